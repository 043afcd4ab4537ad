"""Statistics over delivered records and messages: duplicates, skew, lateness."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodflow.operators.windows import pane_start
from moodflow.sources import records as R


def redelivered(records: DataFrame) -> DataFrame:
    """Records delivered more than once: ``shard_id, seq_no, copies``."""
    return (
        records.groupBy("shard_id", "seq_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def shared_payloads(records: DataFrame) -> DataFrame:
    """Payloads held by several distinct records: ``data, records, shards``."""
    return (
        records.groupBy("data")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("shard_id").alias("shards"))
        .where(F.col("records") > 1)
    )


def key_skew(records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` partition keys with most records: ``partition_key, n, share, rank``."""
    per_key = records.groupBy("partition_key").agg(F.count(F.lit(1)).alias("n"))
    total = per_key.select(F.sum("n")).scalar()
    order = [F.col("n").desc(), F.col("partition_key").asc()]
    top = per_key.orderBy(*order).limit(k)
    return top.select(
        "partition_key", "n", (F.col("n") / total).alias("share"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    )


def shard_batches(records: DataFrame, shards: DataFrame, interval: str = "10 seconds") -> DataFrame:
    """Records and bytes per shard and batch interval, with the shard's parent.

    ``records`` carries ``bytes`` (payload length) or the payload ``data``.
    """
    size = F.col("bytes") if "bytes" in records.columns else F.length("data")
    per = records.groupBy("shard_id", pane_start(F.col("arrival_ts"), interval).alias("batch_start")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(size).cast("long").alias("bytes")
    )
    parents = shards.select("shard_id", F.col("parent_shard_id").alias("parent"))
    return per.join(parents, "shard_id", "left")


def late_arrivals(records: DataFrame, delay_seconds: float = 10.0, buckets: int | None = None) -> DataFrame:
    """Records arriving more than ``delay_seconds`` before the latest earlier arrival.

    Delivery order is ascending ``seq_no``.  ``high`` is the largest
    ``arrival_ts`` among records with a smaller ``seq_no``.  The running
    maximum is a bucketed prefix scan: records are split into ``seq_no``
    ranges (quantile boundaries), each range is scanned in its own task, and
    the maxima of the earlier ranges (one row per range) are added back.
    """
    spark = records.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = records.approxQuantile("seq_no", [i / n for i in range(1, n)], 0.001)
    splits = [float("-inf")] + sorted(set(float(b) for b in bounds)) + [float("inf")]
    rows = records.select("shard_id", "seq_no", "arrival_ts", F.col("seq_no").cast("double").alias("_s"))
    bucketed = Bucketizer(splits=splits, inputCol="_s", outputCol="_b").transform(rows).drop("_s")
    earlier = Window.partitionBy("_b").orderBy("seq_no").rangeBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_local_high", F.max("arrival_ts").over(earlier))
    maxima = bucketed.groupBy("_b").agg(F.max("arrival_ts").alias("_m"))
    prefix = maxima.select(
        "_b", F.max("_m").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior")
    )
    high = F.greatest("_local_high", "_prior")
    lag = (F.unix_micros(high) - F.unix_micros("arrival_ts")) / F.lit(1e6)
    return (
        local.join(F.broadcast(prefix), "_b")
        .select("shard_id", "seq_no", "arrival_ts", high.alias("high"), lag.alias("lag_seconds"))
        .where(F.col("lag_seconds") > delay_seconds)
    )


def created_moment(year, month, date, time):
    """The UTC moment of an envelope's creation fields, null when invalid.

    The offset is part of the parsed text, so the result does not depend on
    the session time zone.
    """
    text = F.concat_ws(" ", year, month, date, time, F.lit("+0000"))
    return F.when(
        year.isNotNull() & month.isNotNull() & date.isNotNull() & time.isNotNull(),
        F.try_to_timestamp(text, F.lit("yyyy MMM d HH:mm:ss Z")),
    )


def delivery_balance(records: DataFrame, archived: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Whether each line of the stream was stored once: counts per ``shard_id`` and ``hour`` (UTC).

    ``archived`` and ``quarantined`` are the stored tables, with the key of a
    line.  ``missing`` counts lines that neither holds, ``repeated`` those
    stored more than once, in one of them or in both.  Copies of a record
    count once; a record whose lines are all blank counts as a record only.
    """
    key = ["shard_id", "seq_no", "line_no"]
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600).alias("hour")
    record = records.select("shard_id", "seq_no", F.lit(0).alias("line_no"), F.col("arrival_ts").alias("ts"))
    delivered = R.split_records(records).select(*key, "ts").unionByName(record)

    def rows(df: DataFrame, hour, archive: int, quarantine: int) -> DataFrame:
        return df.select(*key, hour, F.lit(archive).alias("a"), F.lit(quarantine).alias("q"))

    no_hour = F.lit(None).cast("timestamp").alias("hour")
    everything = rows(delivered, hour, 0, 0).union(rows(archived, no_hour, 1, 0)).union(rows(quarantined, no_hour, 0, 1))
    lines = everything.groupBy(*key).agg(F.max("hour").alias("hour"), F.sum("a").alias("a"), F.sum("q").alias("q"))
    is_line = F.col("line_no") > 0
    return lines.where("hour is not null").groupBy("shard_id", "hour").agg(
        F.count_if(~is_line).alias("records"),
        F.count_if(is_line).alias("lines"),
        F.count_if(is_line & (F.col("a") > 0)).alias("archived"),
        F.count_if(is_line & (F.col("q") > 0)).alias("quarantined"),
        F.count_if(is_line & (F.col("a") + F.col("q") == 0)).alias("missing"),
        F.count_if(is_line & (F.col("a") + F.col("q") > 1)).alias("repeated"),
    )


# Hexadecimal digits of a hash that divide a shard's range for counting.
SPLIT_DIGITS = 3


def shard_splits(keys: DataFrame, shards: list[tuple[str, int, int]]) -> DataFrame:
    """Where a split divides each shard's records best: ``shard_id, records, share, split_at, larger_part``.

    ``keys`` has the ``partition_key`` of every record, and ``shards`` lists
    the open shards with the inclusive range of hashes each holds.  A split at
    a hash keeps the lower hashes in one part.  ``split_at`` is that hash as a
    decimal string, null if all records of the shard have the same one: no
    split relieves such a shard.

    A shard may hold any number of keys.  They are first counted by the
    leading digits of their hashes.  Only those whose digits are the ones in
    which half of the records is reached, and the next hash after them, can
    be the best place.
    """
    spark = keys.sparkSession
    per_key = keys.groupBy("partition_key").agg(F.count(F.lit(1)).alias("n"))
    hashes = per_key.select(R.shard_for_key(F.col("partition_key"), shards).alias("shard_id"), F.md5("partition_key").alias("hash"), "n")
    hashes = hashes.where("shard_id is not null").withColumn("digits", F.substring("hash", 1, SPLIT_DIGITS))
    spans = hashes.groupBy("shard_id", "digits").agg(F.sum("n").alias("n"), F.min("hash").alias("first"))
    # At most 4096 rows for each shard.
    so_far = Window.partitionBy("shard_id").orderBy("digits")
    total = F.sum("n").over(Window.partitionBy("shard_id"))
    spans = spans.withColumns({"below": F.sum("n").over(so_far) - F.col("n"), "total": total, "next": F.lead("first").over(so_far)})
    half = spans.where("2 * below <= total and 2 * (below + n) > total")
    inside = hashes.join(half.select("shard_id", "digits", "below"), ["shard_id", "digits"])
    before = F.sum("n").over(Window.partitionBy("shard_id").orderBy("hash")) - F.col("n")
    places = inside.select("shard_id", "hash", (F.col("below") + before).alias("below")).union(
        half.where("next is not null").select("shard_id", F.col("next").alias("hash"), (F.col("below") + F.col("n")).alias("below"))
    )
    totals = spans.groupBy("shard_id").agg(F.first("total").alias("records"))
    larger = F.greatest("below", F.col("records") - F.col("below"))
    best = places.where("below > 0").join(totals, "shard_id").groupBy("shard_id").agg(F.min(F.struct(larger.alias("larger"), "hash")).alias("best"))
    # A row for each shard.  No numeric type of Spark holds a whole hash.
    found = {r["shard_id"]: r for r in totals.join(best, "shard_id", "left").collect()}
    whole, rows = sum(r["records"] for r in found.values()), []
    for shard_id, _, _ in shards:
        r = found.get(shard_id)
        records, split = (r["records"], r["best"]) if r else (0, None)
        at, part = (str(int(split["hash"], 16)), split["larger"]) if split else (None, records)
        rows.append((shard_id, records, records / whole if records else 0.0, at, part))
    return spark.createDataFrame(rows, "shard_id string, records bigint, share double, split_at string, larger_part bigint")


def term_pulls(messages: DataFrame, label: str, seconds: int = 600) -> DataFrame:
    """How much each term moves the share of ``label`` in a period, and did in the one before.

    ``messages`` have ``ts, label, terms``.  A term's pull is the share among
    the messages with it minus that among those without: 0 if none has it,
    null if all have.  Returns ``period_start, term, n, positive, pull,
    previous_pull`` for the terms of each period that has messages, and those
    of the period before; ``positive`` counts the messages with the label.
    """
    period = (F.floor(F.unix_seconds("ts") / seconds) * seconds).alias("period")
    rows = messages.select(period, (F.col("label") == label).cast("long").alias("p"), F.array_distinct("terms").alias("terms"))
    totals = rows.groupBy("period").agg(F.count(F.lit(1)).alias("all_n"), F.sum("p").alias("all_p"))
    counts = rows.select("period", "p", F.explode("terms").alias("term")).groupBy("period", "term").agg(
        F.count(F.lit(1)).alias("n"), F.sum("p").alias("p")
    )
    none, names = F.lit(0).cast("long"), ["n", "p", "before_n", "before_p"]
    now = counts.select("period", "term", "n", "p", none.alias("before_n"), none.alias("before_p"))
    later = counts.select((F.col("period") + seconds).alias("period"), "term", none.alias("n"), none.alias("p"), F.col("n").alias("before_n"), F.col("p").alias("before_p"))
    both = now.union(later).groupBy("period", "term").agg(*(F.sum(c).alias(c) for c in names))
    before = totals.select((F.col("period") + seconds).alias("period"), F.col("all_n").alias("before_all_n"), F.col("all_p").alias("before_all_p"))
    sizes = totals.join(before, "period", "left")

    def pull(prefix: str):
        n, p, all_n, all_p = (F.col(prefix + c) for c in ("n", "p", "all_n", "all_p"))
        return F.when(all_n.isNotNull() & (n == 0), 0.0).otherwise(F.try_divide(p, n) - F.try_divide(all_p - p, all_n - n))

    return both.join(sizes, "period").select(
        F.timestamp_seconds("period").alias("period_start"), "term", "n", F.col("p").alias("positive"),
        pull("").alias("pull"), pull("before_").alias("previous_pull"),
    )
