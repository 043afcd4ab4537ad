"""JSON handling for raw statuses and stream envelopes.

Lines are parsed once into Spark's VARIANT type, so a malformed line becomes
null instead of failing the job, and a field's JSON type can be checked
without a second parse.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENVELOPE_FIELDS = ("content", "year", "month", "date", "time")

# VARIANT types whose value is rendered as text when read as a message.
_NUMERIC_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "FLOAT", "DOUBLE")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def parse_object(line: Column) -> Column:
    """The line as a VARIANT when it is one JSON object, else null.

    Valid JSON whose first non-blank character is ``{`` starts with an object.
    The line is parsed as the first of two array elements, the second being a
    hash of the line, which the line cannot hold itself.  If anything follows
    the object, the hash is not where it should be.
    """
    mark = F.xxhash64(line)
    array = F.try_parse_json(F.concat(F.lit("["), line, F.lit(","), mark.cast("string"), F.lit("]")))

    def first(array: Column) -> Column:
        alone = (F.try_variant_get(array, "$[1]", "bigint") == mark) & F.try_variant_get(array, "$[2]", "variant").isNull()
        return F.when(alone, F.try_variant_get(array, "$[0]", "variant"))

    return F.when(line.rlike(r"^[ \t\n\r]*\{"), _once(array, first))


def with_object(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_obj``, each line's JSON object (see :func:`parse_object`).

    The column is generated: filters on what is read from it stay above it,
    where on a plain column they would parse each line again.
    """
    return lines.select("*", F.explode(F.array(parse_object(F.col(line_col)))).alias("_obj"))


def string_field(obj: Column, name: str) -> Column:
    """Top-level field ``name`` when it holds a JSON string, else null."""
    field = F.try_variant_get(obj, f"$.{name}", "variant")
    return F.when(
        F.schema_of_variant(field) == "STRING",
        F.try_variant_get(obj, f"$.{name}", "string"),
    )


def integer_field(obj: Column, path: str) -> Column:
    """The field at ``path`` (names joined by dots) when it is a JSON integer of 64 bits, else null."""
    is_integer = F.schema_of_variant(F.try_variant_get(obj, f"$.{path}", "variant")) == "BIGINT"
    return F.when(is_integer, F.try_variant_get(obj, f"$.{path}", "bigint"))


def _number_text(line: Column, name: str, value: Column) -> Column:
    """How the line writes the number ``value`` of the object's own field ``name``.

    Parsing changes 1.50 or 1e5, so the text is looked up in the line.  Fields
    of the same name may lie deeper in the object: the text sought is the one
    that, put in quotes wherever it is, makes the object's own field a string.
    """
    field, number = rf'("{name}"[ \t\n\r]*:[ \t\n\r]*)', "[0-9.eE+-]"

    def is_own(text: Column) -> Column:
        there = F.concat(F.lit(field + r"\Q"), text, F.lit(rf"\E(?!{number})"))
        quoted = F.try_parse_json(F.regexp_replace(line, there, F.lit('$1""')))
        return F.schema_of_variant(F.try_variant_get(quoted, f"$.{name}", "variant")) == "STRING"

    written = F.array_distinct(F.regexp_extract_all(line, F.lit(rf"{field}(-?[0-9]{number}*)"), 2))
    return F.get(F.filter(written, lambda x: (x.cast("double") == value.cast("double")) & is_own(x)), 0)


def text_or_number_field(obj: Column, name: str, line: Column) -> Column:
    """Field ``name`` of the object in ``line`` when it holds a string, or a number as its JSON text."""
    field = F.try_variant_get(obj, f"$.{name}", "variant")
    kind = F.schema_of_variant(field)
    is_number = F.lit(False)
    for prefix in _NUMERIC_PREFIXES:
        is_number = is_number | kind.startswith(prefix)
    value = F.try_variant_get(obj, f"$.{name}", "string")
    return F.when(kind == "STRING", value).when(is_number, F.coalesce(_number_text(line, name, value), value))


def split_created_at(created_at: Column) -> Column:
    """Struct of year, month, date and time from a status creation string.

    ``Tue Nov 11 11:11:11 +0000 2014`` gives 2014, Nov, 11 and 11:11:11; a
    string with fewer than six space-separated fields gives nulls.
    """
    parts = F.split(created_at, " ")
    ok = F.size(parts) >= 6
    return F.struct(
        F.when(ok, F.get(parts, 5)).alias("year"),
        F.when(ok, F.get(parts, 1)).alias("month"),
        F.when(ok, F.get(parts, 2)).alias("date"),
        F.when(ok, F.get(parts, 3)).alias("time"),
    )


def delete_line_feeds(text: Column) -> Column:
    """Delete every line feed; nothing takes its place."""
    return F.translate(text, "\n", "")


def encode_envelope(content: Column, year: Column, month: Column, date: Column, time: Column) -> Column:
    """One JSON line holding the five envelope fields."""
    return F.to_json(
        F.struct(
            content.alias("content"),
            year.alias("year"),
            month.alias("month"),
            date.alias("date"),
            time.alias("time"),
        )
    )


def envelope_field(obj: Column, name: str, line: Column) -> Column:
    """Envelope field ``name`` of the object in ``line``.

    ``content`` is a string, or a number's JSON text; it is null when the
    line is not a JSON object or its content is missing, null or of another
    type.  The date fields are read when they are strings.
    """
    return text_or_number_field(obj, name, line) if name == "content" else string_field(obj, name)


def parse_envelope(line: Column) -> Column:
    """Struct of the envelope fields of a stream line (see :func:`envelope_field`)."""
    return _once(
        parse_object(line), lambda obj: F.struct(*[envelope_field(obj, f, line).alias(f) for f in ENVELOPE_FIELDS])
    )
