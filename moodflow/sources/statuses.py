"""Raw status lines: parsing, the English filter and envelope projection.

A status line is one JSON document from the public sample feed.  Ingestion
keeps English statuses with text and a full creation string and turns each
into a five-field envelope; everything else is dropped and counted.  Each
line is parsed once; the outcome of every line is a column, so accepted and
rejected lines come from the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodflow.functions import json_fields as J

OUTCOMES = ("not_json", "not_english", "no_text", "bad_created_at", "accepted")


def with_status_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``is_object``, ``lang``, ``text`` and ``created_at`` parsed from each line.

    Fields are null unless they hold JSON strings.
    """
    return J.with_object(lines, line_col).select(
        *lines.columns,
        F.col("_obj").isNotNull().alias("is_object"),
        J.string_field(F.col("_obj"), "lang").alias("lang"),
        J.string_field(F.col("_obj"), "text").alias("text"),
        J.string_field(F.col("_obj"), "created_at").alias("created_at"),
    )


def with_status_id(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status_id``, the id that the feed gave the status; null if a line has none."""
    return lines.withColumn("status_id", J.integer_field(J.parse_object(F.col(line_col)), "id"))


def with_author(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``author``, the id of the account that wrote the status; null if a line has none."""
    return lines.withColumn("author", J.integer_field(J.parse_object(F.col(line_col)), "user.id"))


def deleted_ids(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``status_id`` of every status that a delete notice among the lines names, once each."""
    named = J.integer_field(J.parse_object(F.col(line_col)), "delete.status.id")
    # Most lines are no notices and need not be parsed for this.
    return lines.where(F.col(line_col).contains("delete")).select(named.alias("status_id")).dropna().distinct()


def outcome(lang: str = "en"):
    """Why ingestion accepts or rejects a line with status fields (first that applies)."""
    full_date = F.coalesce(F.size(F.split(F.col("created_at"), " ")) >= 6, F.lit(False))
    return (
        F.when(~F.col("is_object"), "not_json")
        .when(~F.coalesce(F.col("lang") == F.lit(lang), F.lit(False)), "not_english")
        .when(F.col("text").isNull(), "no_text")
        .when(~full_date, "bad_created_at")
        .otherwise("accepted")
    )


def scan_statuses(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse status lines, keeping those that are one JSON object.

    Adds ``lang``, ``text`` and ``created_at`` and drops ``line``.  Delete and
    limit notices parse, with all three null.  Works on batch and streaming
    input.
    """
    return with_status_fields(lines, line_col).where("is_object").drop("is_object", line_col)


def filter_statuses(statuses: DataFrame, lang: str = "en") -> DataFrame:
    """Keep statuses whose language is exactly ``lang`` and that have text."""
    return statuses.where((F.col("lang") == F.lit(lang)) & F.col("text").isNotNull())


def with_created_parts(statuses: DataFrame) -> DataFrame:
    """Add year, month, date and time split from ``created_at``."""
    parts = J.split_created_at(F.col("created_at"))
    return statuses.select("*", *[parts[f].alias(f) for f in ("year", "month", "date", "time")])


def project_envelope(statuses: DataFrame) -> DataFrame:
    """Turn filtered statuses into envelope columns.

    Drops rows without a full creation string; ``content`` is the text with
    line feeds deleted.  Columns other than lang, text and created_at stay.
    """
    return (
        with_created_parts(statuses)
        .where(F.col("year").isNotNull())
        .withColumn("content", J.delete_line_feeds(F.col("text")))
        .drop("lang", "text", "created_at")
    )


def with_envelope(envelopes: DataFrame) -> DataFrame:
    """Add the ``envelope`` JSON line of each envelope row."""
    return envelopes.withColumn(
        "envelope", J.encode_envelope(*[F.col(f) for f in J.ENVELOPE_FIELDS])
    )


def with_outcome(lines: DataFrame, lang: str = "en", line_col: str = "line") -> DataFrame:
    """Status lines with their parsed fields and ``reason`` (see :data:`OUTCOMES`)."""
    return with_status_fields(lines, line_col).withColumn("reason", outcome(lang))


def accepted_envelopes(scored: DataFrame, line_col: str = "line") -> DataFrame:
    """Envelope rows of the lines of :func:`with_outcome` that were accepted."""
    ok = scored.where(F.col("reason") == "accepted").drop("reason", "is_object", line_col)
    return with_envelope(project_envelope(ok))


def ingest(lines: DataFrame, lang: str = "en", line_col: str = "line") -> DataFrame:
    """Status lines to envelope rows: parse, filter, project and encode."""
    return accepted_envelopes(with_outcome(lines, lang, line_col), line_col)
