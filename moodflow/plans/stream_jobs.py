"""Jobs over the record stream: reading, splitting, parsing and stream statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.functions.text import analyze
from moodflow.operators import stream_stats as ST
from moodflow.operators import windows as W
from moodflow.operators.features import keep_known_terms as keep_known
from moodflow.plans import common as P
from moodflow.session import run_folder
from moodflow.sources import records as R
from moodflow.streaming.delivery import write_deliveries

KEY = list(R.MESSAGE_KEY)


def read_record_stream(spark: SparkSession, root: str) -> DataFrame:
    """Read the record stream once through, each delivered record once."""
    stream = R.read_records(spark, P.table_path(root, "stream_records"), streaming=True)
    return write_deliveries(stream, run_folder(spark, "record-stream"), R.as_stream_rows)


def union_streams(spark: SparkSession, root: str) -> DataFrame:
    """One stream per listed shard, merged; each delivered record once."""
    shard_ids = [r[0] for r in P.table(spark, root, "stream_shards").select("shard_id").collect()]
    merged = R.union_streams(R.per_shard_streams(spark, P.table_path(root, "stream_records"), shard_ids))
    return write_deliveries(merged, run_folder(spark, "union"), R.as_stream_rows)


def split_records(spark: SparkSession, root: str) -> DataFrame:
    return P.stream_lines(spark, root)


def parse_content(spark: SparkSession, root: str) -> DataFrame:
    """Messages ``ts, content`` by key; dropped lines are counted as observed metrics named ``parse_content``."""
    return P.messages(spark, root, observation="parse_content").select(*KEY, "ts", "content")


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Stream lines without readable content, written by a stream to a folder."""
    stream = R.read_records(spark, P.table_path(root, "stream_records"), streaming=True)
    bad = lambda records: R.quarantined_lines(R.split_records(records))
    return write_deliveries(stream, run_folder(spark, "stream-quarantine"), bad).select(*KEY, "line")


def redelivered_records(spark: SparkSession, root: str) -> DataFrame:
    recs = R.read_records(spark, P.table_path(root, "stream_records"))
    return ST.redelivered(recs)


def cross_record_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return ST.shared_payloads(P.records(spark, root))


def partition_key_skew(spark: SparkSession, root: str) -> DataFrame:
    return ST.key_skew(P.records(spark, root, "partition_key"))


def plan_shard_splits(spark: SparkSession, root: str) -> DataFrame:
    """For each open shard, the hash key at which a split divides its records best."""
    shards = R.open_shards(P.table(spark, root, "stream_shards"))
    return ST.shard_splits(P.records(spark, root, "partition_key"), shards)


def shard_throughput(spark: SparkSession, root: str) -> DataFrame:
    recs = P.records(spark, root, "arrival_ts", F.length("data").alias("bytes"))
    return ST.shard_batches(recs, P.table(spark, root, "stream_shards"))


def late_records(spark: SparkSession, root: str) -> DataFrame:
    return ST.late_arrivals(P.records(spark, root, "arrival_ts"))


def messages_per_batch(spark: SparkSession, root: str) -> DataFrame:
    """Messages and distinct records per 10-second batch interval."""
    msgs = P.messages(spark, root)
    return msgs.groupBy(W.pane_start(F.col("ts")).alias("batch_start")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("shard_id", "seq_no").alias("records")
    )


def ingest_lag(spark: SparkSession, root: str) -> DataFrame:
    """Seconds from status creation to arrival, per message with a valid creation time."""
    msgs = P.messages(spark, root)
    created = ST.created_moment(F.col("year"), F.col("month"), F.col("date"), F.col("time"))
    return (
        msgs.withColumn("created", created)
        .where(F.col("created").isNotNull())
        .select(*KEY, "created", ((F.unix_micros("ts") - F.unix_micros("created")) / F.lit(1e6)).alias("lag_seconds"))
    )


def _analysed_messages(spark: SparkSession, root: str) -> DataFrame:
    return P.messages(spark, root).withColumn("terms", analyze(F.col("content")))


def keep_known_terms(spark: SparkSession, root: str) -> DataFrame:
    model = P.fit_xml_model(spark, root)
    return keep_known(_analysed_messages(spark, root), model.idf, KEY)


def trending_terms_per_window(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent analysed terms of each sliding window."""
    terms = _analysed_messages(spark, root).select("ts", F.explode("terms").alias("term"))
    counts = W.windows_from_panes(W.pane_counts(terms, ["term"]), ["term"])
    top = W.top_per_group(counts, ["window_start"], "term", k)
    return top.select("window_start", "term", "n", F.col("rank").cast("int").alias("rank"))


def approx_frequent_terms(spark: SparkSession, root: str, support: float = 0.01) -> DataFrame:
    """Terms making up at least ``support`` of all term occurrences on the stream.

    Counted exactly with a partial (map-side) aggregation, whose output is
    bounded by the vocabulary, so ``est`` is the exact count.
    """
    terms = _analysed_messages(spark, root).select(F.explode("terms").alias("term"))
    # Stored, so that the total does not take a second pass over the stream.
    counts = P.stored(terms.groupBy("term").agg(F.count(F.lit(1)).alias("n")), "term-counts")
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * F.lit(support)).select("term", F.col("n").cast("double").alias("est"))


def approx_window_distinct_contents(spark: SparkSession, root: str) -> DataFrame:
    """Messages and estimated distinct texts per sliding window.

    Each 10-second pane keeps a HyperLogLog sketch of its texts; a window's
    estimate is the union of its six pane sketches, so texts are never
    copied into every window.
    """
    msgs = P.messages(spark, root)
    panes = msgs.groupBy(W.pane_start(F.col("ts")).alias("pane_start")).agg(
        F.count(F.lit(1)).alias("n"),
        # The sketch skips empty strings; a fixed prefix keeps texts distinct and counts "".
        F.hll_sketch_agg(F.concat(F.lit("#"), F.col("content")), 16).alias("sketch"),
    )
    per_window = panes.select(F.explode(W.windows_of_pane(F.col("pane_start"))).alias("window_start"), "n", "sketch")
    return per_window.groupBy("window_start").agg(
        F.sum("n").alias("messages"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct_est"),
    )


# Equivalent SQL (DuckDB, tables as views under their names) for the jobs above
# whose results plain SQL can state.
_DELIVERED = """
  SELECT DISTINCT shard_id, seq_no, partition_key, timezone('UTC', arrival_ts) AS arrival_ts, data
  FROM stream_records
"""

REDELIVERED_RECORDS_SQL = """
SELECT shard_id, seq_no, count(*) AS copies FROM stream_records GROUP BY shard_id, seq_no HAVING count(*) > 1
"""

CROSS_RECORD_DUPLICATES_SQL = f"""
SELECT data, count(*) AS records, count(DISTINCT shard_id) AS shards
FROM ({_DELIVERED}) GROUP BY data HAVING count(*) > 1
"""

PARTITION_KEY_SKEW_SQL = f"""
SELECT partition_key, n, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, partition_key) AS INTEGER) AS rank
FROM (SELECT partition_key, count(*) AS n FROM ({_DELIVERED}) GROUP BY partition_key)
QUALIFY rank <= 20
"""

SHARD_THROUGHPUT_SQL = f"""
SELECT r.shard_id, r.batch_start, r.n, r.bytes, s.parent_shard_id AS parent
FROM (SELECT shard_id, make_timestamp((epoch_us(arrival_ts) // 10000000) * 10000000) AS batch_start,
             count(*) AS n, CAST(sum(octet_length(data)) AS BIGINT) AS bytes
      FROM ({_DELIVERED}) GROUP BY ALL) r
LEFT JOIN stream_shards s ON r.shard_id = s.shard_id
"""

LATE_RECORDS_SQL = f"""
SELECT shard_id, seq_no, arrival_ts, high, (epoch_us(high) - epoch_us(arrival_ts)) / 1e6 AS lag_seconds
FROM (SELECT shard_id, seq_no, arrival_ts,
             max(arrival_ts) OVER (ORDER BY seq_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
      FROM ({_DELIVERED}))
WHERE arrival_ts < high - INTERVAL 10 SECOND
"""


def model_drift_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Per sliding window: messages, messages with no term known to the model, and their share.

    A message without a kept term is labelled by the class prior alone; a
    rising share shows the stream's vocabulary drifting from the corpus.
    """
    model = P.fit_xml_model(spark, root)
    # Stored, since both sides of the join below need them.
    msgs = P.stored(_analysed_messages(spark, root).select(*KEY, "ts", "terms"), "analysed-messages")
    known = (
        msgs.select(*KEY, F.explode("terms").alias("term"))
        .join(model.idf.select("term"), "term", "left_semi")
        .select(*KEY)
        .distinct()
    )
    flagged = msgs.join(known.withColumn("_known", F.lit(1)), KEY, "left").select(
        "ts", F.col("_known").isNull().cast("long").alias("unknown")
    )
    panes = flagged.groupBy(W.pane_start(F.col("ts")).alias("pane_start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("unknown").alias("u")
    )
    per_window = panes.select(F.explode(W.windows_of_pane(F.col("pane_start"))).alias("window_start"), "n", "u")
    return per_window.groupBy("window_start").agg(
        F.sum("n").alias("messages"), F.sum("u").alias("unknown_messages")
    ).withColumn("unknown_share", F.col("unknown_messages") / F.col("messages"))


def unknown_terms_per_window(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent stream terms of each window that the model does not weigh.

    Terms outside the model's kept terms (never seen in training, or pruned)
    carry no weight; the frequent ones are candidates for new training text.
    """
    model = P.fit_xml_model(spark, root)
    terms = _analysed_messages(spark, root).select("ts", F.explode("terms").alias("term"))
    # Counted first: a frequent term reaches the join once per pane, not once per use.
    panes = W.pane_counts(terms, ["term"]).join(model.idf.select("term"), "term", "left_anti")
    counts = W.windows_from_panes(panes, ["term"])
    top = W.top_per_group(counts, ["window_start"], "term", k)
    return top.select("window_start", "term", "n", F.col("rank").cast("int").alias("rank"))
