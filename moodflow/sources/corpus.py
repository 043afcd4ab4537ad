"""Training corpora: the delimited text form and the XML form.

Delimited lines look like ``id%%%label%%%text``: a literal separator with no
quoting, carriage returns removed, fields after the third ignored.  The XML
form is a run of ``TWEET`` records with no root element, the id in the
``NEWID`` attribute, labels in ``TOPICS/D`` and the text in ``TEXT/BODY``.

Both are read as whole tables of lines or files; records are split, parsed
and validated with built-in expressions, so malformed lines and records are
set aside row by row instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from moodflow.functions.text import clean_text

DELIMITER = "%%%"
# Labels that the converter writes as topics and the XML reader accepts.
KNOWN_LABELS = ("positive", "negative")

# A TWEET record runs from its start tag through the next end tag.
TWEET_RECORD_PATTERN = r"(?s)<TWEET[\s>/].*?</TWEET>"
# Files read from a corpus folder: lower-case .xml directly inside it.
XML_FILE_GLOB = "*.xml"
XML_ENCODING = "ISO-8859-1"

_TWEET_SCHEMA = StructType(
    [
        StructField("_NEWID", StringType()),
        StructField("_LEWISSPLIT", StringType()),
        StructField("_ENCODING", StringType()),
        StructField("TOPICS", StructType([StructField("D", ArrayType(StringType()))])),
        StructField("TEXT", StructType([StructField("BODY", StringType())])),
        StructField("BODY", StringType()),
        StructField("_corrupt_record", StringType()),
    ]
)
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}
_EDGE_WHITESPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z"
# What an XML 1.0 text or attribute cannot hold, or gives back changed.
_UNSAFE_IN_XML = r"[\x00-\x1F\uFFFE\uFFFF]|^ | \z"
URL_ENCODING = "url"

_RECORD_END = "</TWEET>"
_BODY_CONTENT = r"<BODY(?:\s[^>]*+)?>(.*?)</BODY\s*+>"
_TEXT_BODY_CONTENT = r"<TEXT(?:\s[^>]*+)?>.*?" + _BODY_CONTENT
# Tags and comments; a CDATA section stays, since it is text.
_MARKUP = r"(?s)<!--.*?-->|<[^!][^>]*+>"


def split_fields(line: Column, sep: str = DELIMITER) -> Column:
    """The fields of a delimited line, carriage returns removed first."""
    return F.split(F.translate(line, "\r", ""), "\\Q" + sep + "\\E", -1)


def scan_delimited_corpus(
    lines: DataFrame,
    line_col: str = "line",
    sep: str = DELIMITER,
    observation: Observation | str | None = None,
) -> DataFrame:
    """Delimited lines to ``doc_id, label, text``, one row per usable line.

    Lines with fewer than three fields are dropped; when ``observation`` is
    given it records their number as ``dropped_lines`` and the total as
    ``lines`` when the first action on the result runs (an action that runs
    extra jobs over the plan, such as a global sort, counts them again).
    Other input columns are kept, ``line_col`` is removed.
    """
    fields = lines.withColumn("_f", split_fields(F.col(line_col), sep))
    usable = F.size("_f") >= 3
    if observation is not None:
        fields = fields.observe(
            observation,
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(~usable, 1)).alias("dropped_lines"),
        )
    return (
        fields.where(usable)
        .withColumn("doc_id", F.get("_f", 0))
        .withColumn("label", F.get("_f", 1))
        .withColumn("text", F.get("_f", 2))
        .drop("_f", line_col)
    )


def topic_of(label: Column, known=KNOWN_LABELS) -> Column:
    """The label when it is exactly one of the known labels, else null."""
    return F.when(label.isin(*known), label)


def to_tweet_rows(corpus: DataFrame) -> DataFrame:
    """Delimited corpus rows to ``doc_id, topic, body`` for the XML form."""
    return (
        corpus.withColumn("topic", topic_of(F.col("label")))
        .withColumn("body", clean_text(F.col("text")))
        .drop("label", "text")
    )


def write_xml_corpus(rows: DataFrame, path: str, files: int | None = None, mode: str = "errorifexists") -> None:
    """Write ``doc_id, topic, body`` rows as TWEET records into folder ``path``.

    The id goes to both OLDID and NEWID, the topic to ``TOPICS/D`` only when
    it is not null, the body to ``TEXT/BODY``.  Text is escaped by the XML
    writer, so the folder reads back unchanged; files are UTF-8.  An id or a
    body with characters that XML cannot hold, such as U+0007, makes a record
    with the attribute ``ENCODING="url"``: both are URL-encoded there, and
    :func:`parse_records` decodes them.  An existing folder is an error unless
    ``mode`` says otherwise.
    """
    unsafe = F.coalesce(F.col("doc_id").rlike(_UNSAFE_IN_XML), F.lit(False)) | F.coalesce(
        F.col("body").rlike(_UNSAFE_IN_XML), F.lit(False)
    )
    safe = {c: F.when(unsafe, F.url_encode(c)).otherwise(F.col(c)) for c in ("doc_id", "body")}
    records = rows.withColumns(safe | {"_ENCODING": F.when(unsafe, URL_ENCODING)}).select(
        F.lit("YES").alias("_TOPICS"),
        F.lit("TRAIN").alias("_LEWISSPLIT"),
        F.lit("TRAINING-SET").alias("_CGISPLIT"),
        "_ENCODING",
        F.col("doc_id").alias("_OLDID"),
        F.col("doc_id").alias("_NEWID"),
        F.lit("11-NOV-2014 11:11:11.11").alias("DATE"),
        F.when(F.col("topic").isNotNull(), F.struct(F.array("topic").alias("D"))).alias("TOPICS"),
        F.struct(F.coalesce(F.col("body"), F.lit("")).alias("BODY")).alias("TEXT"),
    )
    if files is not None:
        records = records.repartition(files)
    (
        records.write.format("xml")
        .option("rowTag", "TWEET")
        .option("rootTag", "TWEETS")
        .mode(mode)
        .save(path)
    )


def read_xml_folder(spark: SparkSession, path: str) -> DataFrame:
    """Raw TWEET records of the UTF-8 files ``*.xml`` directly inside ``path``.

    Returns ``file_id, record_no, raw`` for :func:`parse_records`.  Files are
    read as text that ends at each end tag, so a large file is split among
    tasks.  ``file_id`` is a hash of the full path, and ``record_no`` numbers
    the records of the folder uniquely, in no particular order.
    """
    pieces = (
        spark.read.option("lineSep", _RECORD_END)
        .option("pathGlobFilter", XML_FILE_GLOB)
        .option("recursiveFileLookup", "false")
        .text(path)
    )
    raw = F.regexp_extract(F.concat("value", F.lit(_RECORD_END)), r"(?s)<TWEET[\s>/].*", 0)
    return pieces.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.monotonically_increasing_id().alias("record_no"),
        raw.alias("raw"),
    ).where(F.col("raw") != "")


def select_corpus_files(files: DataFrame, folder: str = "data") -> DataFrame:
    """Keep files whose relative path is ``<folder>/NAME.xml`` exactly."""
    prefix = folder.rstrip("/") + "/"
    pattern = "^" + prefix + r"[^/]+\.xml$"
    # The prefix and suffix tests can be pushed to the scan; the pattern decides.
    return files.where(
        F.col("path").startswith(prefix) & F.col("path").endswith(".xml") & F.col("path").rlike(pattern)
    )


def xml_records(files: DataFrame, encoding: str = XML_ENCODING) -> DataFrame:
    """Split files into raw TWEET records: ``file_id, record_no, raw``.

    ``record_no`` is the 1-based position of the record in its file.
    """
    text = F.decode(F.col("content"), encoding)
    return files.select(
        "file_id",
        F.posexplode(F.regexp_extract_all(text, F.lit(TWEET_RECORD_PATTERN), 0)).alias("pos", "raw"),
    ).select("file_id", (F.col("pos") + 1).cast("int").alias("record_no"), "raw")


def _without_markup(raw: Column, content: str) -> Column:
    """The text of the element whose content is group 1 of ``content``, child tags left out."""
    text = F.regexp_replace(F.regexp_extract(raw, "(?s)" + content, 1), _MARKUP, "")
    return F.from_xml(F.concat(F.lit("<TWEET><BODY>"), text, F.lit("</BODY></TWEET>")), _TWEET_SCHEMA, _XML_OPTIONS)["BODY"]


def parse_records(records: DataFrame) -> DataFrame:
    """Parse raw TWEET records, flagging the ones that are not well-formed.

    Adds ``doc_id``, ``split`` (LEWISSPLIT), ``body`` (TEXT/BODY, else a BODY
    directly under TWEET, entities decoded, tags inside it left out, edge
    whitespace removed, empty when absent), ``labels`` (the ``TOPICS/D`` texts
    untrimmed, in order) and ``malformed``.
    """
    p = F.from_xml(F.col("raw"), _TWEET_SCHEMA, _XML_OPTIONS)
    parsed = records.withColumn("_p", p)
    text_body, direct_body = F.col("_p.TEXT.BODY"), F.col("_p.BODY")
    # The parser keeps child elements as markup, which a decoded "&lt;" cannot be told from.
    body = (
        F.when(~F.coalesce(text_body, direct_body).contains("<"), F.coalesce(text_body, direct_body))
        .when(text_body.isNotNull(), _without_markup(F.col("raw"), _TEXT_BODY_CONTENT))
        .when(direct_body.isNotNull(), _without_markup(F.col("raw"), _BODY_CONTENT))
    )
    body = F.regexp_replace(F.coalesce(body, F.lit("")), _EDGE_WHITESPACE, "")
    encoded = F.coalesce(F.col("_p._ENCODING") == URL_ENCODING, F.lit(False))

    def decoded(value: Column) -> Column:
        return F.when(encoded, F.try_url_decode(value)).otherwise(value)

    return parsed.select(
        *[c for c in records.columns],
        decoded(F.col("_p._NEWID")).alias("doc_id"),
        F.col("_p._LEWISSPLIT").alias("split"),
        decoded(body).alias("body"),
        F.coalesce(F.col("_p.TOPICS.D"), F.array().cast("array<string>")).alias("labels"),
        F.col("_p._corrupt_record").isNotNull().alias("malformed"),
    )


def well_formed(parsed: DataFrame, keep_split: bool = False) -> DataFrame:
    """Documents ``file_id, record_no, doc_id, body, labels`` of the well-formed parsed records."""
    cols = ["file_id", "record_no", "doc_id", "body", "labels"] + (["split"] if keep_split else [])
    return parsed.where(~F.col("malformed")).select(*cols)


def scan_xml_corpus(
    files: DataFrame,
    encoding: str = XML_ENCODING,
    keep_split: bool = False,
) -> DataFrame:
    """XML corpus files to documents ``file_id, record_no, doc_id, body, labels``.

    Malformed records are dropped here; :func:`set_aside_malformed` keeps them.
    """
    return well_formed(parse_records(xml_records(files, encoding)), keep_split)


def scan_xml_folder(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder written by :func:`write_xml_corpus`; malformed records are left out."""
    return well_formed(parse_records(read_xml_folder(spark, path)))


def set_aside_malformed(parsed: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write parsed records under ``path`` in one pass, and return the documents and the malformed records.

    Those are ``file_id, record_no, raw``, and lie in a folder of their own
    (``malformed=true``).
    """
    rows = parsed.withColumn("raw", F.when(F.col("malformed"), F.col("raw")))
    rows.write.partitionBy("malformed").parquet(path)
    stored = parsed.sparkSession.read.schema(rows.schema).parquet(path)
    return well_formed(stored), stored.where("malformed").select("file_id", "record_no", "raw")


def xml_quarantine(files: DataFrame, encoding: str = XML_ENCODING) -> DataFrame:
    """The TWEET records that are not well-formed: ``file_id, record_no, raw``."""
    parsed = parse_records(xml_records(files, encoding))
    return parsed.where(F.col("malformed")).select("file_id", "record_no", "raw")
