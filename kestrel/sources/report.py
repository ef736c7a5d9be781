"""Text report sinks: one formatted line per result row, written in result order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def report_lines(df: DataFrame, template: str, *cols: str | Column) -> DataFrame:
    """``(value)``: ``template`` (``format_string`` syntax) applied to ``cols`` of each row.
    A null value prints as ``null``."""
    args = [F.col(c) if isinstance(c, str) else c for c in cols]
    return df.select(F.format_string(template, *args).alias("value"))


def write_text_report(df: DataFrame, path: str, template: str, *cols: str | Column) -> None:
    """Write one line per row of ``df`` to text files under ``path``.

    When ``df`` is sorted, Spark writes each range partition to its own part file in
    range order, so reading the part files in name order gives the rows in result order
    without funnelling the report through one task.
    """
    report_lines(df, template, *cols).write.mode("overwrite").text(path)
