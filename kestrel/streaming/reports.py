"""Streaming reports over landing folders of ratings, prose lines, purchases and readings.

Each ``start_*`` function defines the stream and starts it; ``available_now=True`` runs
until everything present has been processed and then stops (a scheduled incremental
run), ``False`` keeps the query running with micro-batches every ``interval``. Restarting
with the same ``checkpoint`` resumes from the saved offsets and state.

No query sets a watermark: every report must count rows however late they arrive, so
state is kept for every key (bounded by the number of keys, not rows, except for the
de-duplication of whole rows, whose state is the set of distinct rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.numeric import MONEY, cents
from kestrel.plans.prose import words
from kestrel.sources.tables import TABLE_SCHEMAS
from kestrel.streaming.sinks import current_rows, query_id, rows_before, write_upserts

# Inactivity that ends a rating session.
SESSION_GAP_MINUTES = 30


def table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    columns: list[str] | None = None,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files of ``table`` landing in ``folder``, read with the
    table's declared schema."""
    declared = TABLE_SCHEMAS[table]
    ddl = ", ".join(f"`{c}` {t}" for c, t in declared.items())
    reader = spark.readStream.schema(ddl)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    df = reader.parquet(folder)
    return df.select(*(columns or list(declared)))


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def _start(df: DataFrame, mode: str, sink, checkpoint: str, name: str, available_now: bool, interval: str) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint).queryName(name)
    return _trigger(writer, available_now, interval).start()


def _upserts(output: str, keys: list[str], checkpoint: str):
    """A sink that keeps the table at ``output`` current, given the rows that each batch changed."""
    def write(batch: DataFrame, epoch: int) -> None:
        write_upserts(batch, epoch, output, keys, query_id(batch.sparkSession, checkpoint))

    return write


def wait(query: StreamingQuery) -> None:
    """Block until an available-now query has caught up, re-raising its failure."""
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise failure


def start_rating_histogram(spark, source, checkpoint, output, glob=None, max_files=None, available_now=True, interval="1 minute"):
    """Rows per stored rating text, kept current in a keyed table at ``output``."""
    ratings = table_stream(spark, source, "ratings", ["rating"], glob, max_files)
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, "update", _upserts(output, ["rating"], checkpoint), checkpoint, "rating_histogram_stream", available_now, interval)


def rating_histogram_table(spark: SparkSession, output: str) -> DataFrame:
    return current_rows(spark, output, ["rating"])


def start_word_frequency(spark, source, checkpoint, output, glob=None, max_files=None, available_now=True, interval="1 minute"):
    """Occurrences per normalised word over arriving prose lines."""
    lines = table_stream(spark, source, "book_lines", ["line"], glob, max_files)
    counts = words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return _start(counts, "update", _upserts(output, ["word"], checkpoint), checkpoint, "word_frequency_stream", available_now, interval)


def word_frequency_table(spark: SparkSession, output: str) -> DataFrame:
    return current_rows(spark, output, ["word"])


def start_customer_spend(spark, source, checkpoint, output, glob=None, max_files=None, available_now=True, interval="1 minute"):
    """Exact cent totals per customer over arriving order lines."""
    purchases = table_stream(spark, source, "purchases", ["customer_id", "amount"], glob, max_files)
    totals = purchases.groupBy("customer_id").agg(F.sum(cents("amount")).cast(MONEY).alias("total"))
    return _start(totals, "update", _upserts(output, ["customer_id"], checkpoint), checkpoint, "customer_spend_stream", available_now, interval)


def customer_spend_table(spark: SparkSession, output: str) -> DataFrame:
    return current_rows(spark, output, ["customer_id"])


def start_hourly_item_counts(spark, source, checkpoint, output, glob=None, max_files=None, available_now=True, interval="1 minute"):
    """Ratings per movie per UTC clock hour; a late row updates its own hour's row."""
    ratings = table_stream(spark, source, "ratings", ["item_id", "rated_at"], glob, max_files)
    timed = ratings.where(F.col("rated_at").isNotNull())
    counts = timed.groupBy(F.window("rated_at", "1 hour").alias("w"), "item_id").agg(F.count(F.lit(1)).alias("n"))
    shaped = counts.select(F.col("w.start").alias("window_start"), "item_id", "n")
    return _start(shaped, "update", _upserts(output, ["window_start", "item_id"], checkpoint), checkpoint, "hourly_item_counts_stream", available_now, interval)


def hourly_item_counts_table(spark: SparkSession, output: str) -> DataFrame:
    return current_rows(spark, output, ["window_start", "item_id"])


def start_monthly_min_temperature(spark, source, checkpoint, output, glob=None, max_files=None, available_now=True, interval="1 minute"):
    """Lowest TMIN per station and calendar month; a later, lower reading updates the row."""
    weather = table_stream(spark, source, "weather", ["station_id", "obs_date", "entry_type", "value"], glob, max_files)
    tmin = weather.where((F.col("entry_type") == "TMIN") & F.col("value").isNotNull())
    lows = tmin.groupBy("station_id", F.trunc("obs_date", "month").alias("month_start")).agg(F.min("value").alias("min_tmin"))
    return _start(lows, "update", _upserts(output, ["station_id", "month_start"], checkpoint), checkpoint, "monthly_min_temperature_stream", available_now, interval)


def monthly_min_temperature_table(spark: SparkSession, output: str) -> DataFrame:
    return current_rows(spark, output, ["station_id", "month_start"])


def _sessions(rows: DataFrame) -> DataFrame:
    """``(user_id, session_start, session_end, n)`` of rating rows, split by inactivity.

    Spark joins session windows that touch, so the window gap is one microsecond short of the inactivity
    gap: rows exactly 30 minutes apart start a new session, and the end (last row + 30 minutes) adds the
    microsecond back."""
    gap = f"{SESSION_GAP_MINUTES * 60 * 1_000_000 - 1} microseconds"
    found = rows.groupBy("user_id", F.session_window("rated_at", gap).alias("s")).agg(F.count(F.lit(1)).alias("n"))
    return found.select("user_id", F.col("s.start").alias("session_start"), (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"), "n")


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """The same columns, with the sessions of a user that overlap joined into one."""
    earlier = Window.partitionBy("user_id").orderBy("session_start", "session_end").rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("session_start") >= F.max("session_end").over(earlier), F.lit(True)).cast("int")
    so_far = Window.partitionBy("user_id").orderBy("session_start", "session_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = sessions.withColumn("_apart", apart).withColumn("_number", F.sum("_apart").over(so_far))
    merged = numbered.groupBy("user_id", "_number").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("n").alias("n"))
    return merged.drop("_number")


def start_user_sessions(spark, source, checkpoint, output, glob=None, max_files=None, available_now=True, interval="1 minute"):
    """Per-user sessions split by ``SESSION_GAP_MINUTES`` of inactivity.

    The table holds one row per user with all their sessions. A batch forms sessions of its own rows and
    merges them with the earlier ones of the same users, as late rows may extend or join them. It
    writes those users alone. The table is all the state there is."""
    ratings = table_stream(spark, source, "ratings", ["user_id", "rated_at"], glob, max_files)

    def merge(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        query, found = query_id(session, checkpoint), _sessions(batch).persist()
        before = rows_before(session, epoch, output, ["user_id"], query)
        if before is not None:
            touched = before.join(found.select("user_id").distinct(), "user_id", "left_semi")
            merged = merge_sessions(found.unionByName(touched.select("user_id", F.inline("sessions"))))
        else:
            merged = found
        each = F.struct("session_start", "session_end", "n")
        write_upserts(merged.groupBy("user_id").agg(F.sort_array(F.collect_list(each)).alias("sessions")), epoch, output, ["user_id"], query)
        found.unpersist()

    return _start(ratings.where(F.col("rated_at").isNotNull()), "append", merge, checkpoint, "user_sessions_stream", available_now, interval)


def user_sessions_table(spark: SparkSession, output: str) -> DataFrame:
    return current_rows(spark, output, ["user_id"]).select("user_id", F.inline("sessions"))


def start_ratings_dedup(spark, source, checkpoint, output, glob=None, max_files=None, available_now=True, interval="1 minute"):
    """Each distinct rating row once, the first copy to arrive; later copies are dropped.

    The file sink commits each batch's files in its own log, so a restart neither loses
    nor duplicates output, and the state store remembers every row already passed on."""
    cols = ["user_id", "item_id", "rating", "rated_at"]
    ratings = table_stream(spark, source, "ratings", cols, glob, max_files)
    distinct = ratings.dropDuplicates(cols)
    writer = (
        distinct.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .queryName("ratings_dedup_stream")
    )
    return _trigger(writer, available_now, interval).start()


def ratings_dedup_table(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output)
