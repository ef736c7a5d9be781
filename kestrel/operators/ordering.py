"""Global positions computed without funnelling every row through one task.

A window with ``orderBy`` but no ``partitionBy`` makes Spark move the whole input into a
single partition. These operators range-partition the rows by the ordering key instead,
so that partitions follow each other in order, and store the partition number with each
row. Each partition is then numbered on its own, and the totals of the partitions before
it, one row per partition, give what to add to its local positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.materialize import materialize


def _in_ranges(df: DataFrame, key: Column, partitions: int | None) -> DataFrame:
    """``df`` in ascending ranges of ``key``, with each row's range number in ``_range``.

    Written out once: range boundaries come from a sample, so a second run might draw others."""
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    saved, _ = materialize(df.repartitionByRange(partitions, key).withColumn("_range", F.spark_partition_id()), "ranges")
    return saved


def _offsets(ranged: DataFrame, amount: Column) -> DataFrame:
    """``(_range, _offset)``: the sum of ``amount`` over all earlier ranges, one row per range."""
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("_range").agg(amount.alias("_size"))
    return sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))


def dense_rank_desc(df: DataFrame, col: str, rank_name: str, partitions: int | None = None) -> DataFrame:
    """Add ``rank_name``: the dense rank of ``col`` in descending order (1 for the largest).

    Rows with a null ``col`` are dropped. The input is written once, so that the distinct
    values and the final join read it instead of recomputing it.
    """
    values, _ = materialize(df.where(F.col(col).isNotNull()), "rank-input")
    ranged = _in_ranges(values.select(col).distinct(), F.col(col).desc(), partitions)
    local = F.row_number().over(Window.partitionBy("_range").orderBy(F.col(col).desc()))
    ranked = ranged.withColumn("_local", local).join(F.broadcast(_offsets(ranged, F.count(F.lit(1)))), "_range")
    return values.join(ranked.select(col, (F.col("_offset") + F.col("_local")).cast("int").alias(rank_name)), col)


def running_count(df: DataFrame, order_col: str, flag: Column, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: how many rows with ``order_col`` at or before this row's have ``flag`` true.

    ``order_col`` must be unique. The table of offsets has one row per partition, so
    broadcasting it is bounded.
    """
    ranged = _in_ranges(df.withColumn("_flag", F.when(flag, 1).otherwise(0)), F.col(order_col).asc(), partitions)
    so_far = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = ranged.withColumn("_local", F.sum("_flag").over(so_far)).join(F.broadcast(_offsets(ranged, F.sum("_flag"))), "_range")
    return counted.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop("_range", "_flag", "_local", "_offset")
