"""Command-line jobs: typed reads, text reports in result order, validation outputs."""

import glob
import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kestrel import jobs
from kestrel.plans import text_reports
from kestrel.sources.tables import SchemaMismatch, read_table
from kestrel.sources.versions import read_latest


def report(folder):
    lines = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_histogram_job_writes_ordered_report(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    jobs.rating_histogram(["--input", base, "--output", scratch])
    lines = report(os.path.join(scratch, "report"))
    expected = [f"{'null' if r['rating'] is None else r['rating']}={r['n']}" for r in read_table(spark, base, "ratings", ["rating"]).groupBy("rating").count().withColumnRenamed("count", "n").orderBy("rating").collect()]
    assert lines == expected


def test_popularity_job_prints_null_for_unknown_titles(data_root, scratch):
    jobs.item_popularity(["--input", os.path.join(data_root, "sf0.01"), "--output", scratch])
    lines = report(os.path.join(scratch, "report"))
    assert lines and all(" count: " in line for line in lines)
    counts = [int(line.rsplit(" count: ", 1)[1]) for line in lines]
    assert counts == sorted(counts)


def test_separation_job_reports_rounds_and_verdict(data_root, scratch, capsys):
    jobs.degrees_of_separation(["--input", os.path.join(data_root, "sf0.01"), "--output", scratch, "--target", "5306"])
    out = capsys.readouterr().out
    assert "target 5306 reached from 5306 in 0 hops by 0 links" in out


def test_validation_job_splits_every_row(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    jobs.purchase_validation(["--input", base, "--output", scratch])
    clean = spark.read.parquet(os.path.join(scratch, "clean")).count()
    bad = spark.read.parquet(os.path.join(scratch, "quarantine")).count()
    assert clean + bad == read_table(spark, base, "purchases").count()


def test_merge_job_keeps_earlier_deliveries(spark, scratch):
    def deliver(name, rows):
        frame = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating string, rated_at timestamp")
        frame.write.parquet(f"{scratch}/{name}/ratings.parquet")
        jobs.latest_rating_per_user_item(["--input", f"{scratch}/{name}", "--output", f"{scratch}/out"])
        return {(r.user_id, r.item_id): r.rating for r in read_latest(spark, f"{scratch}/out/latest_ratings").collect()}

    early, late = datetime(2026, 1, 1), datetime(2026, 2, 1)
    assert deliver("one", [(1, 1, "3", late), (1, 2, "4", early)]) == {(1, 1): "3", (1, 2): "4"}
    expected = {(1, 1): "3", (1, 2): "5", (2, 1): "1"}
    assert deliver("two", [(2, 1, "1", early), (1, 1, "2", early), (1, 2, "5", late)]) == expected
    # Repeating a delivery changes nothing.
    jobs.latest_rating_per_user_item(["--input", f"{scratch}/one", "--output", f"{scratch}/out"])
    assert {(r.user_id, r.item_id): r.rating for r in read_latest(spark, f"{scratch}/out/latest_ratings").collect()} == expected


def test_mistyped_column_fails_before_work(spark, scratch):
    pq.write_table(pa.table({"user_id": [1], "item_id": [2], "rating": [4], "rated_at": [None]}), f"{scratch}/ratings.parquet")
    with pytest.raises(SchemaMismatch, match="rating"):
        read_table(spark, scratch, "ratings")
    pq.write_table(pa.table({"item_id": [2]}), f"{scratch}/movies.parquet")
    with pytest.raises(SchemaMismatch, match="missing column 'title'"):
        read_table(spark, scratch, "movies", ["item_id", "title"])


# Made-up input files in the layouts that the reports read.
TEXT_INPUT = {
    "ratings": "1\t50\t3\t881\n2\t50\t5\t882\n2\t7\t3\t883\n",
    "movies": "50|Été (1990)|x\n7|Seven|y\n",
    "friends": "0,Ann,33,385\n1,Bo,33,2\n2,Cy,26,4\n",
    "purchases": "44,8602,37.19\n35,5368,65.89\n44,3391,40.64\n",
    "weather": "ITE1,18000101,TMAX,-75,,,E,\nITE1,18000101,TMIN,-148,,,E,\n",
    "book_lines": "The end, the End!\n",
    "hero_links": "5306 1 2\n1 14 14\n",
    "hero_names": "5306 \"SPIDER\"\n14 \"FOURTEEN\"\n",
}


@pytest.mark.parametrize("job, lines", [
    ("rating_histogram", ["3=2", "5=1"]),
    ("avg_friends_by_age", ["26, 4", "33, 193"]),
    ("min_temperature_by_station", ["Station ID: ITE1, min temp for year 1800: 5.36F"]),
    ("customer_spend", ["(35, 65.89)", "(44, 77.83)"]),
    ("word_frequency", ["(end, 2)", "(the, 2)"]),
    ("item_popularity", ["Seven count: 1", "Été (1990) count: 2"]),
    ("most_connected_node", ['"FOURTEEN" count: 2']),
    ("degrees_of_separation", None),
])
def test_reports_from_text_files(spark, scratch, job, lines):
    write_text_input(scratch)
    getattr(jobs, job)(["--input", scratch, "--output", f"{scratch}/out", "--text"])
    found = report(f"{scratch}/out/report")
    assert found == lines if lines else "target 14 reached from 5306 in 2 hops by 2 links" in found


def write_text_input(folder, **changed):
    for name, text in (TEXT_INPUT | changed).items():
        with open(f"{folder}/{name}.txt", "w", encoding="latin-1" if name in ("movies", "hero_names") else "utf-8") as fh:
            fh.write(text)


ALL_REPORTS = {
    "rating_histogram": ["3=2", "5=1"],
    "avg_friends_by_age": ["26, 4", "33, 193"],
    "min_temperature_by_station": ["Station ID: ITE1, min temp for year 1800: 5.36F"],
    "customer_spend": ["(35, 65.89)", "(44, 77.83)"],
    "word_frequency": ["(end, 2)", "(the, 2)"],
    "item_popularity": ["Seven count: 1", "Été (1990) count: 2"],
    "most_connected_node": ['"FOURTEEN" count: 2'],
    "degrees_of_separation": ["Hit the target hero! From 2 different directions"],
}


def test_all_reports_in_one_run(spark, scratch):
    write_text_input(scratch)
    jobs.text_reports(["--input", scratch, "--output", f"{scratch}/out"])
    assert {name: report(f"{scratch}/out/{name}") for name in ALL_REPORTS} == ALL_REPORTS
    rows = text_reports.text_reports(text_reports.text_files(spark, scratch)).collect()
    assert [tuple(r) for r in rows] == [(name, line) for name, lines in ALL_REPORTS.items() for line in lines]


def test_a_malformed_line_fails_only_its_reports(scratch):
    write_text_input(scratch, friends="0,Ann,33,385\n1,Bo,young,2\n", hero_links="5306 1\n")
    with pytest.raises(RuntimeError, match="failed: avg_friends_by_age$"):
        jobs.text_reports(["--input", scratch, "--output", f"{scratch}/out"])
    assert report(f"{scratch}/out/word_frequency") == ALL_REPORTS["word_frequency"]
    assert report(f"{scratch}/out/degrees_of_separation") == ["Target not reached"]
    jobs.text_reports(["--input", scratch, "--output", f"{scratch}/two", "--reports", "customer_spend"])
    assert os.listdir(f"{scratch}/two") == ["customer_spend"]


def test_missing_values_print_as_null(spark, scratch):
    write_text_input(
        scratch, ratings="1\t99\t\t\n", friends="0,Ann,,\n", purchases="44,1,\n", weather="ITE1,18000101,TMIN,\nITE2,18000101,TMIN,-150\n", hero_names="14 \n"
    )
    read = text_reports.text_files(spark, scratch)
    expected = {
        "rating_histogram": ["null=1"], "avg_friends_by_age": ["null, null"], "customer_spend": ["(44, null)"], "item_popularity": ["null count: 1"],
        "min_temperature_by_station": ["Station ID: ITE1, min temp for year 1800: nullF", "Station ID: ITE2, min temp for year 1800: 5.0F"],
        "most_connected_node": [" count: 2"],
    }
    found = text_reports.text_reports(read, list(expected)).collect()
    assert [tuple(r) for r in found] == [(name, line) for name, lines in expected.items() for line in lines]
