"""Dense dictionaries: values numbered from 0 in ascending order.

A global ``row_number`` over an unpartitioned window would sort every value
in one task.  Instead the distinct values are range-partitioned and sorted
within partitions, each row takes its position inside its partition, and the
partition sizes (one row per partition) give the offsets.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_index(
    values: DataFrame,
    col: str,
    id_col: str,
    partitions: int | None = None,
    cached: list | None = None,
    unique: bool = False,
) -> DataFrame:
    """Number the distinct non-null values of ``col`` 0..n-1 in ascending order.

    Returns ``col, id_col`` (an int).  With ``unique`` the values of ``col``
    are already distinct, no ``distinct`` shuffle runs and the other columns
    of ``values`` are kept.  The ranged rows are persisted so that positions
    and partition sizes come from one and the same partitioning; the
    persisted frame is appended to ``cached`` for the caller to release.
    """
    spark = values.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = values.where(F.col(col).isNotNull())
    rows = rows if unique else rows.select(col).distinct()
    keep = [c for c in rows.columns if c != col]
    ranged = (
        rows.repartitionByRange(n, col)
        .sortWithinPartitions(col)
        .select(
            col,
            *keep,
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_mid"),
        )
        .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    if cached is not None:
        cached.append(ranged)
    # One row per partition: a table whose size is bounded by n.
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    return ranged.join(F.broadcast(offsets), "_part").select(
        col, (F.col("_offset") + F.col("_pos")).cast("int").alias(id_col), *keep
    )


def encode(df: DataFrame, dictionary: DataFrame, col: str, id_col: str) -> DataFrame:
    """Replace ``col`` by its id from ``dictionary(col, id_col)``."""
    return df.join(dictionary.select(col, id_col), col, "inner").drop(col)


def decode(df: DataFrame, dictionary: DataFrame, col: str, id_col: str) -> DataFrame:
    """Replace ``id_col`` by its value from ``dictionary(col, id_col)``."""
    return df.join(dictionary.select(col, id_col), id_col, "inner").drop(id_col)
