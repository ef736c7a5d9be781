"""The eight basic reports as text lines, one function for all kinds of input.

Each report names the tables it reads, so it runs on its own, on Parquet tables or on text files. A
reader ``read(table, columns)`` supplies them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.relational import ordered
from kestrel.plans import friends, heroes, prose, purchases, ratings, weather
from kestrel.sources.report import report_lines, write_text_report
from kestrel.sources.text import read_text_table

Reader = Callable[[str, list[str]], DataFrame]


class TextReport(NamedTuple):
    """A report and how its rows are printed: ``format_string`` template, its arguments and the row order."""

    build: Callable[[Reader], DataFrame]
    template: str
    columns: Sequence[str | Callable[[], Column]]
    order: Sequence[str] = ()

    def rows(self, read: Reader) -> DataFrame:
        """The report's rows, in order."""
        found = self.build(read)
        return ordered(found, *self.order) if self.order else found

    def arguments(self) -> list[str | Column]:
        return [column if isinstance(column, str) else column() for column in self.columns]


def _verdict() -> Column:
    """The result of the separation search in words."""
    reached = F.format_string("Hit the target hero! From %d different directions", "hits")
    return F.when(F.col("hits") > 0, reached).otherwise(F.lit("Target not reached"))


REPORTS = {
    "rating_histogram": TextReport(
        lambda read: ratings.rating_histogram(read("ratings", ["rating"])), "%s=%d", ["rating", "n"], ["rating"]
    ),
    "avg_friends_by_age": TextReport(
        lambda read: friends.avg_friends_by_age(read("friends", ["age", "num_friends"])), "%s, %s", ["age", "avg_friends"], ["age"]
    ),
    "min_temperature_by_station": TextReport(
        lambda read: weather.min_temperature_by_station(read("weather", ["station_id", "entry_type", "value"])),
        f"Station ID: %s, min temp for year {weather.REPORT_YEAR}: %sF", ["station_id", "min_temp_f"], ["station_id"],
    ),
    "customer_spend": TextReport(
        lambda read: purchases.customer_spend(read("purchases", ["customer_id", "amount"])), "(%s, %s)", ["customer_id", "total"], ["total", "customer_id"]
    ),
    "word_frequency": TextReport(lambda read: prose.word_frequency(read("book_lines", ["line"])), "(%s, %s)", ["word", "n"], ["n", "word"]),
    "item_popularity": TextReport(
        lambda read: ratings.item_popularity(read("ratings", ["item_id"]), read("movies", ["item_id", "title"])),
        "%s count: %s", ["title", "n"], ["n", "item_id"],
    ),
    "most_connected_node": TextReport(
        lambda read: heroes.most_connected_node(read("hero_links", ["hero_id", "linked"]), read("hero_names", ["hero_id", "label"])), "%s count: %s", ["name", "n"]
    ),
    "degrees_of_separation": TextReport(lambda read: heroes.degrees_of_separation(read("hero_links", ["hero_id", "linked"]))[0], "%s", [_verdict]),
}


def text_files(spark: SparkSession, folder: str) -> Reader:
    """A reader of the text files ``<folder>/<table>.txt``. A malformed line fails whoever reads it."""
    return lambda table, columns: read_text_table(spark, folder, table).select(*columns)


def report_text(name: str, read: Reader) -> DataFrame:
    """``(report, line)``: the lines of one report, in report order."""
    report = REPORTS[name]
    lines = report_lines(report.rows(read), report.template, *report.arguments())
    return lines.select(F.lit(name).alias("report"), F.col("value").alias("line"))


def text_reports(read: Reader, names: Sequence[str] = tuple(REPORTS)) -> DataFrame:
    """``(report, line)`` of the named reports, all by default."""
    found = report_text(names[0], read)
    for name in names[1:]:
        found = found.unionByName(report_text(name, read))
    return found


def write_text_reports(read: Reader, output: str, names: Sequence[str] = tuple(REPORTS)) -> None:
    """Write the lines of each named report to ``<output>/<name>``, in report order.

    Reports do not depend on each other: when one fails, the others are written all the same, and the run
    then fails with the names of those that could not be."""
    failed = {}
    for name in names:
        report = REPORTS[name]
        try:
            write_text_report(report.rows(read), f"{output}/{name}", report.template, *report.arguments())
        except Exception as error:
            failed[name] = error
    if failed:
        raise RuntimeError(f"reports that failed: {', '.join(failed)}") from next(iter(failed.values()))
