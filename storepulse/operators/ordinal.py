"""Exact 0-based positions without a global sort into one task.

A position is the number of rows before a row in a given order. Rows are cut
into range buckets of a unique integer sort key; each bucket holds at most
``BUCKET_WIDTH`` rows, bucket sizes are counted with a partial aggregate,
their running offsets come from a window over the (few) buckets, and the
position inside a bucket from a window bounded by the bucket width.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKET_WIDTH = 1 << 16


def with_ordinal(df: DataFrame, order_key: str, name: str = "ordinal", partition: tuple[str, ...] = (),
                 bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Add ``name``: the 0-based rank of ``order_key`` within ``partition``.

    ``order_key`` must be a non-negative integer, unique within a partition.
    """
    parts = list(partition)
    keyed = df.withColumn("_bucket", F.floor(F.col(order_key) / F.lit(bucket_width)))
    sizes = keyed.groupBy(*parts, "_bucket").agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_n").over(Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
    ).select(*parts, "_bucket", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(*parts, "_bucket").orderBy(order_key)
    return (
        keyed.join(offsets, [*parts, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.row_number().over(inner) - 1).cast("bigint"))
        .drop("_bucket", "_offset")
    )


def with_running(df: DataFrame, order_key: str, name: str, value: Column, partition: tuple[str, ...], largest: bool = False,
                 bucket_width: int = BUCKET_WIDTH) -> DataFrame:
    """Add ``name``: the sum (or largest) of ``value`` from the first row of the partition to this one.

    ``order_key`` must be a non-negative integer, unique within a partition.
    """
    parts, fold = list(partition), F.max if largest else F.sum
    keyed = df.withColumns({"_bucket": F.floor(F.col(order_key) / F.lit(bucket_width)), "_value": value})
    totals = keyed.groupBy(*parts, "_bucket").agg(fold("_value").alias("_total"))
    earlier = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*parts, "_bucket", fold("_total").over(earlier).alias("_before"))
    here = fold("_value").over(Window.partitionBy(*parts, "_bucket").orderBy(order_key).rowsBetween(Window.unboundedPreceding, 0))
    joined = keyed.join(before, [*parts, "_bucket"])
    total = F.greatest("_before", here) if largest else F.coalesce("_before", F.lit(0)) + here
    return joined.withColumn(name, total).drop("_bucket", "_value", "_before")
