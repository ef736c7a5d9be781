"""Command-line entry points: each job reads its tables from an input folder, checks
their declared column types, and writes its results under an output folder.

Run one with ``python -m kestrel.jobs <job> --input DIR --output DIR [options]`` or the
matching ``kestrel-<job>`` console script. On a cluster, submit it with ``spark-submit``;
``--master`` is only needed to run locally.
"""

from __future__ import annotations

import argparse
import os
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators.relational import ordered
from kestrel.plans import weather
from kestrel.plans.text_reports import REPORTS, TextReport, text_files, write_text_reports
from kestrel.session import STREAMING_CONF, build_session
from kestrel.sources.report import write_text_report
from kestrel.sources.tables import read_table
from kestrel.sources.text import read_text_table


def _parser(job: str, description: str) -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog=f"kestrel-{job.replace('_', '-')}", description=description)
    p.add_argument("--input", required=True, help="folder holding the input tables (<name>.parquet)")
    p.add_argument("--output", required=True, help="folder to write results into")
    p.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    return p


class _TextFolder(str):
    """An input folder that holds text files instead of Parquet tables."""


def _report_parser(job: str, description: str) -> argparse.ArgumentParser:
    p = _parser(job, description)
    p.add_argument("--text", dest="input_kind", action="store_const", const=_TextFolder, default=str, help="read <name>.txt text files instead of Parquet tables")
    return p


def _table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    if not isinstance(base, _TextFolder):
        return read_table(spark, base, name, columns)
    found = read_text_table(spark, base, name)
    return found.select(*columns) if columns else found


def _session(args, job: str) -> SparkSession:
    return build_session(f"kestrel-{job}", args.master)


def _out(args, name: str) -> str:
    return os.path.join(args.output, name)


def _report_job(job: str, description: str, report: TextReport):
    """A job that computes one ordered result, saves it as Parquet and as a text report."""

    def main(argv: list[str] | None = None) -> None:
        args = _report_parser(job, description).parse_args(argv)
        spark = _session(args, job)
        base = args.input_kind(args.input)
        report.build(lambda table, columns: _table(spark, base, table, columns)).write.mode("overwrite").parquet(_out(args, "result"))
        saved = spark.read.parquet(_out(args, "result"))
        write_text_report(ordered(saved, *report.order) if report.order else saved, _out(args, "report"), report.template, *report.arguments())

    main.__doc__ = description
    return main


rating_histogram = _report_job("rating_histogram", "Rows per rating text, in rating text order.", REPORTS["rating_histogram"])
avg_friends_by_age = _report_job("avg_friends_by_age", "Truncated mean friend count per age.", REPORTS["avg_friends_by_age"])
min_temperature_by_station = _report_job("min_temperature_by_station", "Lowest TMIN per station in Fahrenheit.", REPORTS["min_temperature_by_station"])
max_temperature_by_station = _report_job(
    "max_temperature_by_station",
    "Highest TMAX per station in Fahrenheit.",
    TextReport(
        lambda read: weather.max_temperature_by_station(read("weather", ["station_id", "entry_type", "value"])),
        f"Station ID: %s, max temp for year {weather.REPORT_YEAR}: %sF", ["station_id", "max_temp_f"], ["station_id"],
    ),
)
customer_spend = _report_job("customer_spend", "Exact total spend per customer, smallest first.", REPORTS["customer_spend"])
word_frequency = _report_job("word_frequency", "Occurrences of each normalised word, rarest first.", REPORTS["word_frequency"])
item_popularity = _report_job("item_popularity", "Ratings per movie with its title, least rated first.", REPORTS["item_popularity"])
most_connected_node = _report_job("most_connected_node", "The most listed character with its name.", REPORTS["most_connected_node"])


def text_reports(argv: list[str] | None = None) -> None:
    """Run all basic reports, or those named, from text files and write each as text lines."""
    p = _parser("text_reports", text_reports.__doc__)
    p.add_argument("--reports", nargs="+", choices=list(REPORTS), default=list(REPORTS), help="reports to run; all by default")
    args = p.parse_args(argv)
    write_text_reports(text_files(_session(args, "text_reports"), args.input), args.output, args.reports)


def degrees_of_separation(argv: list[str] | None = None) -> None:
    """Hops from a start character to a target along directed links, within a bound."""
    from kestrel.plans.heroes import DEFAULT_BOUND, DEFAULT_START, DEFAULT_TARGET
    from kestrel.plans.heroes import degrees_of_separation as search

    p = _report_parser("degrees_of_separation", degrees_of_separation.__doc__)
    p.add_argument("--start", type=int, default=DEFAULT_START)
    p.add_argument("--target", type=int, default=DEFAULT_TARGET)
    p.add_argument("--bound", type=int, default=DEFAULT_BOUND)
    args = p.parse_args(argv)
    spark = _session(args, "degrees_of_separation")
    verdict, rounds = search(_table(spark, args.input_kind(args.input), "hero_links"), args.start, args.target, args.bound)
    verdict.write.mode("overwrite").parquet(_out(args, "result"))
    rounds.write.mode("overwrite").parquet(_out(args, "rounds"))
    lines = [
        f"round {r['iteration']}: frontier {r['frontier_nodes']} nodes, {r['edges_followed']} links followed"
        for r in spark.read.parquet(_out(args, "rounds")).orderBy("iteration").collect()
    ]
    row = spark.read.parquet(_out(args, "result")).first()
    if row["distance"] is None:
        lines.append(f"target {args.target} not reached from {args.start} within {args.bound} hops")
    else:
        lines.append(f"target {args.target} reached from {args.start} in {row['distance']} hops by {row['hits']} links")
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("overwrite").text(_out(args, "report"))
    print("\n".join(lines))


def _split_job(job: str, description: str, table: str, split: Callable):
    """A job that writes a clean table and a quarantine table."""

    def main(argv: list[str] | None = None) -> None:
        args = _parser(job, description).parse_args(argv)
        spark = _session(args, job)
        clean, quarantined = split(read_table(spark, args.input, table))
        clean.write.mode("overwrite").parquet(_out(args, "clean"))
        quarantined.write.mode("overwrite").parquet(_out(args, "quarantine"))

    main.__doc__ = description
    return main


def _friends_split(df):
    from kestrel.plans.friends import friends_validation_split

    return friends_validation_split(df)


def _purchases_split(df):
    from kestrel.plans.purchases import purchase_validation_split

    return purchase_validation_split(df)


def _ratings_split(df):
    from kestrel.plans.ratings import rating_quarantine_split

    return rating_quarantine_split(df)


def _weather_split(df):
    from kestrel.plans.weather import weather_quality_split

    return weather_quality_split(df)


friends_validation = _split_job("friends_validation", "Quarantine members with a missing or implausible age or friend count.", "friends", _friends_split)
purchase_validation = _split_job("purchase_validation", "Quarantine order lines with no amount or a sub-cent amount.", "purchases", _purchases_split)
rating_quarantine = _split_job("rating_quarantine", "Quarantine ratings with an unusable score or time.", "ratings", _ratings_split)
weather_quality_quarantine = _split_job(
    "weather_quality_quarantine", "Quarantine readings with an unknown type, no value or a failed check.", "weather", _weather_split
)


def hero_label_issues(argv: list[str] | None = None) -> None:
    """Check the character lookup against the link graph; writes a check table."""
    from kestrel.plans.heroes import hero_label_issues as issues

    args = _parser("hero_label_issues", hero_label_issues.__doc__).parse_args(argv)
    spark = _session(args, "hero_label_issues")
    found = issues(read_table(spark, args.input, "hero_links"), read_table(spark, args.input, "hero_names"))
    found.write.mode("overwrite").parquet(_out(args, "label_issues"))


def latest_rating_per_user_item(argv: list[str] | None = None) -> None:
    """Merge rating rows into the table keyed by (user_id, item_id) that earlier runs left in the
    output folder, keeping the latest; the result is published as the table's next version."""
    from kestrel.plans.ratings import merge_latest_ratings
    from kestrel.sources.versions import publish, read_latest

    args = _parser("latest_rating_per_user_item", latest_rating_per_user_item.__doc__).parse_args(argv)
    spark = _session(args, "latest_rating_per_user_item")
    table = _out(args, "latest_ratings")
    publish(merge_latest_ratings(read_latest(spark, table), read_table(spark, args.input, "ratings")), table)


def rating_prediction_mf(argv: list[str] | None = None) -> None:
    """Train the rating model on scores before the hold-out start, save it, predict the rest."""
    from kestrel.plans.recommend import rating_prediction

    args = _parser("rating_prediction_mf", rating_prediction_mf.__doc__).parse_args(argv)
    spark = _session(args, "rating_prediction_mf")
    predictions = rating_prediction(read_table(spark, args.input, "ratings"), _out(args, "model"))
    predictions.write.mode("overwrite").parquet(_out(args, "predictions"))


def _stream_job(job: str, description: str, start: Callable, table: str):
    """A streaming job over a landing folder; progress is kept in ``--checkpoint``."""

    def main(argv: list[str] | None = None) -> None:
        from kestrel.streaming.reports import wait

        p = argparse.ArgumentParser(prog=f"kestrel-{job.replace('_', '-')}", description=description)
        p.add_argument("--source", required=True, help="folder where the table's Parquet files land")
        p.add_argument("--checkpoint", required=True, help="folder keeping the query's progress and state")
        p.add_argument("--output", required=True, help="output table folder")
        p.add_argument("--glob", default=None, help=f"file name pattern, e.g. {table}*.parquet")
        p.add_argument("--continuous", action="store_true", help="keep running instead of stopping once caught up")
        p.add_argument("--interval", default="1 minute")
        p.add_argument("--master", default=None)
        args = p.parse_args(argv)
        spark = build_session(f"kestrel-{job}", args.master, STREAMING_CONF)
        query = start(spark, args.source, args.checkpoint, args.output, glob=args.glob,
                      available_now=not args.continuous, interval=args.interval)
        wait(query)

    main.__doc__ = description
    return main


def _streams():
    from kestrel.streaming import reports as r

    return {
        "rating_histogram_stream": _stream_job("rating_histogram_stream", "Rating histogram kept current.", r.start_rating_histogram, "ratings"),
        "word_frequency_stream": _stream_job("word_frequency_stream", "Running word counts.", r.start_word_frequency, "book_lines"),
        "customer_spend_stream": _stream_job("customer_spend_stream", "Customer totals kept current.", r.start_customer_spend, "purchases"),
        "hourly_item_counts_stream": _stream_job("hourly_item_counts_stream", "Ratings per movie per hour.", r.start_hourly_item_counts, "ratings"),
        "monthly_min_temperature_stream": _stream_job(
            "monthly_min_temperature_stream", "Lowest TMIN per station and month.", r.start_monthly_min_temperature, "weather"
        ),
        "user_sessions_stream": _stream_job("user_sessions_stream", "Per-user rating sessions.", r.start_user_sessions, "ratings"),
        "ratings_dedup_stream": _stream_job("ratings_dedup_stream", "Each distinct rating row once.", r.start_ratings_dedup, "ratings"),
    }


def jobs() -> dict[str, Callable]:
    """Every job by name."""
    return {
        "rating_histogram": rating_histogram,
        "avg_friends_by_age": avg_friends_by_age,
        "min_temperature_by_station": min_temperature_by_station,
        "max_temperature_by_station": max_temperature_by_station,
        "customer_spend": customer_spend,
        "word_frequency": word_frequency,
        "item_popularity": item_popularity,
        "most_connected_node": most_connected_node,
        "degrees_of_separation": degrees_of_separation,
        "text_reports": text_reports,
        "friends_validation": friends_validation,
        "purchase_validation": purchase_validation,
        "rating_quarantine": rating_quarantine,
        "weather_quality_quarantine": weather_quality_quarantine,
        "hero_label_issues": hero_label_issues,
        "latest_rating_per_user_item": latest_rating_per_user_item,
        "rating_prediction_mf": rating_prediction_mf,
        **_streams(),
    }


def main(argv: list[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    table = jobs()
    if not argv or argv[0] not in table:
        print("usage: python -m kestrel.jobs <job> [options]\njobs: " + ", ".join(sorted(table)), file=sys.stderr)
        raise SystemExit(2)
    table[argv[0]](argv[1:])


if __name__ == "__main__":
    main()


def _console(name: str) -> Callable[[], None]:
    def run() -> None:
        jobs()[name](sys.argv[1:])

    return run


# Console-script targets, one per job (see pyproject.toml).
for _name in jobs():
    globals()[f"{_name}_main"] = _console(_name)
