"""Station weather reports for the year 1800: extremes, ranges, precipitation, validation.

Readings are tenths of a degree Celsius (TMAX, TMIN), tenths of a millimetre (PRCP) or
millimetres (SNOW). Entry types are compared exactly, so 'tmin' and 'TMAX ' are not
temperature readings. Extremes are aggregated on the raw integer values and converted
once per station: conversion and half-up rounding are monotone, so the extreme of the
converted readings is the converted extreme.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.numeric import fahrenheit_hundredths
from kestrel.operators.relational import split_quarantine
from kestrel.sources.tables import read_table

# Entry types a reading may carry.
KNOWN_TYPES = ["TMAX", "TMIN", "PRCP", "SNOW"]
# Year of the readings, shown in the station reports.
REPORT_YEAR = 1800


def _extreme_f(weather: DataFrame, entry_type: str, fn, name: str) -> DataFrame:
    rows = weather.where(F.col("entry_type") == entry_type).select("station_id", "value")
    return rows.groupBy("station_id").agg(fn("value").alias("_v")).select(
        "station_id", fahrenheit_hundredths(F.col("_v")).alias(name)
    )


def min_temperature_by_station(weather: DataFrame) -> DataFrame:
    """Lowest TMIN per station in Fahrenheit rounded half-up to hundredths."""
    return _extreme_f(weather, "TMIN", F.min, "min_temp_f")


def max_temperature_by_station(weather: DataFrame) -> DataFrame:
    """Highest TMAX per station in Fahrenheit rounded half-up to hundredths."""
    return _extreme_f(weather, "TMAX", F.max, "max_temp_f")


def daily_temperature_range(weather: DataFrame) -> DataFrame:
    """Per station and day with both readings: largest TMAX, smallest TMIN and their spread."""
    temps = weather.where(F.col("value").isNotNull() & F.col("entry_type").isin("TMAX", "TMIN"))
    per_day = temps.groupBy("station_id", "obs_date").agg(
        F.max(F.when(F.col("entry_type") == "TMAX", F.col("value"))).alias("tmax"),
        F.min(F.when(F.col("entry_type") == "TMIN", F.col("value"))).alias("tmin"),
    )
    both = per_day.where(F.col("tmax").isNotNull() & F.col("tmin").isNotNull())
    return both.select("station_id", "obs_date", "tmax", "tmin", (F.col("tmax") - F.col("tmin")).alias("spread"))


def monthly_precipitation(weather: DataFrame) -> DataFrame:
    """Per station and calendar month: precipitation total and days, from distinct readings
    that passed the quality check."""
    rows = weather.where(
        (F.col("entry_type") == "PRCP") & F.col("value").isNotNull() & F.col("q_flag").isNull()
    ).dropDuplicates()
    return rows.groupBy("station_id", F.month("obs_date").alias("month")).agg(
        F.sum("value").cast("bigint").alias("total_prcp"), F.countDistinct("obs_date").cast("int").alias("days")
    )


def weather_rules():
    return [
        (~F.col("entry_type").isin(KNOWN_TYPES), "bad_type"),
        (F.col("value").isNull(), "null_value"),
        (F.col("q_flag").isNotNull(), "failed_check"),
    ]


def weather_quality_split(weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)`` readings; quarantined rows carry their first failing reason."""
    clean, bad = split_quarantine(weather, weather_rules())
    return clean, bad.select("station_id", "obs_date", "entry_type", "value", "q_flag", "reason")


def weather_quality_quarantine(weather: DataFrame) -> DataFrame:
    return weather_quality_split(weather)[1]


def weather_corrections(weather: DataFrame) -> DataFrame:
    """Station, day and type combinations reported with two or more distinct values."""
    rows = weather.where(F.col("value").isNotNull())
    grouped = rows.groupBy("station_id", "obs_date", "entry_type").agg(
        F.countDistinct("value").alias("n_values"), F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )
    return grouped.where(F.col("n_values") >= 2)


def station_temperature_percentiles_approx(weather: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of TMAX per station (values of the station)."""
    rows = weather.where((F.col("entry_type") == "TMAX") & F.col("value").isNotNull())
    pct = rows.groupBy("station_id").agg(F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy).alias("_p"))
    return pct.select(
        "station_id",
        F.col("_p")[0].cast("int").alias("p10"),
        F.col("_p")[1].cast("int").alias("p50"),
        F.col("_p")[2].cast("int").alias("p90"),
    )


def daily_temperature_series(weather: DataFrame) -> DataFrame:
    """``(station_id, entry_type, obs_date, value, filled)``: largest TMAX and smallest TMIN of every day from
    a station's first to its last reading of that type, from readings that passed the quality check.

    Days without a reading lie on the straight line between the readings before and after them. Each
    reading generates the days up to the next one, so only the readings themselves are sorted."""
    rows = weather.where(F.col("entry_type").isin("TMAX", "TMIN") & F.col("value").isNotNull() & F.col("q_flag").isNull())
    extreme = F.when(F.col("entry_type") == "TMAX", F.max("value")).otherwise(F.min("value")).cast("double")
    readings = rows.groupBy("station_id", "entry_type", "obs_date").agg(extreme.alias("reading"))
    following = Window.partitionBy("station_id", "entry_type").orderBy("obs_date")
    days = F.datediff(F.lead("obs_date").over(following), F.col("obs_date"))
    steps = readings.select("*", F.coalesce(days, F.lit(1)).alias("days"), F.lead("reading").over(following).alias("next"))
    every = steps.select("*", F.explode(F.sequence(F.lit(0), F.col("days") - 1)).alias("day"))
    between = F.col("reading") + (F.col("next") - F.col("reading")) * F.col("day") / F.col("days")
    return every.select(
        "station_id", "entry_type", F.date_add("obs_date", F.col("day")).alias("obs_date"),
        F.when(F.col("day") == 0, F.col("reading")).otherwise(between).alias("value"), (F.col("day") > 0).alias("filled"),
    )


def rolling_7day_mean_tmax(weather: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day mean of TMAX in degrees Celsius per station and day.

    Readings are first reduced to one (sum, count) row per station and day, so the window
    partition of a station holds at most one row per calendar day however many readings
    or repeats it has."""
    rows = weather.where((F.col("entry_type") == "TMAX") & F.col("value").isNotNull())
    per_day = rows.groupBy("station_id", "obs_date").agg(F.sum("value").alias("_s"), F.count(F.lit(1)).alias("_n"))
    day_no = F.unix_date("obs_date")
    w = Window.partitionBy("station_id").orderBy(day_no).rangeBetween(-6, 0)
    return per_day.select(
        "station_id",
        "obs_date",
        F.sum("_n").over(w).alias("n"),
        (F.sum("_s").over(w) / F.sum("_n").over(w) / F.lit(10.0)).alias("mean_tmax_c"),
    )


def coldest_day_per_station(weather: DataFrame) -> DataFrame:
    """Per station: its smallest TMIN and the earliest day holding it."""
    rows = weather.where((F.col("entry_type") == "TMIN") & F.col("value").isNotNull())
    best = rows.groupBy("station_id").agg(F.min(F.struct("value", "obs_date")).alias("_m"))
    return best.select("station_id", F.col("_m.obs_date").alias("obs_date"), F.col("_m.value").alias("tmin"))


def station_coverage(weather: DataFrame) -> DataFrame:
    """Per station: days with any reading row, days with a value of each known reading
    type (exact labels), the first and last day with a row, and the longest run of
    consecutive days without any row between those two (0 when there is none).

    Rows are first reduced to one row per station-day with one flag per type (combined on
    the map side), so the per-station window that finds the gaps orders days, not
    readings, and the final per-station aggregate reuses the window's partitioning."""
    typed = [F.max((F.col("entry_type") == t) & F.col("value").isNotNull()).alias(f"_has_{t.lower()}") for t in KNOWN_TYPES]
    days = weather.groupBy("station_id", "obs_date").agg(*typed)
    by_day = Window.partitionBy("station_id").orderBy("obs_date")
    gaps = days.withColumn("_gap", F.datediff("obs_date", F.lag("obs_date").over(by_day)) - 1)
    return gaps.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("days_any"),
        *[F.count(F.when(F.col(f"_has_{t.lower()}"), 1)).alias(f"days_{t.lower()}") for t in KNOWN_TYPES],
        F.min("obs_date").alias("first_day"),
        F.max("obs_date").alias("last_day"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
    )


def _weather(spark, base, cols=None):
    return read_table(spark, base, "weather", cols)


def temperature_anomalies(weather: DataFrame, spreads: float = 3.0, least: float = 1.0, days: int = 30) -> DataFrame:
    """Readings that stray from their station's own yearly course: by more than ``spreads`` times the
    usual distance and at least ``least`` tenths of a degree.

    The course of each station and type is the yearly sine wave closest to its readings. Repeated
    readings count once; readings that failed a quality check and series of fewer than ``days`` days are
    left out. Readings are summed up by day of the year before a course is fitted, so a series is at
    most 365 rows then, however long it is.
    """
    series = ["station_id", "entry_type"]
    readings = weather.where(
        F.col("entry_type").isin("TMAX", "TMIN") & F.col("value").isNotNull() & F.col("q_flag").isNull() & F.col("obs_date").isNotNull()
    ).select(*series, "obs_date", "value").distinct()
    # Day 366 stands at the same point of the wave as day 1.
    season = (F.dayofyear("obs_date") % 365).alias("season")
    per_date = readings.groupBy(*series, "obs_date").agg(
        F.count("value").alias("n"), F.sum("value").alias("total"), F.sum(F.col("value").cast("bigint") * F.col("value")).alias("squares")
    )
    points = per_date.groupBy(*series, season).agg(
        F.count(F.lit(1)).alias("dates"), F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares")
    )
    own = Window.partitionBy(*series)
    angle = F.col("season") * (2 * math.pi / 365)
    placed = points.select(
        "*", F.cos(angle).alias("x"), F.sin(angle).alias("y"), (F.col("total") / F.col("n")).alias("mean"),
        F.sum("dates").over(own).alias("all_dates"), F.count(F.lit(1)).over(own).alias("seasons"), F.sum("n").over(own).alias("all_n"),
    ).where(F.col("all_dates") >= days)
    # Least squares around the means, which keeps short stretches of the year exact.
    off = {c: F.col(c) - F.sum(F.col("n") * F.col(c)).over(own) / F.col("all_n") for c in ("x", "y", "mean")}
    centred = placed.withColumns({"dx": off["x"], "dy": off["y"], "dv": off["mean"]})
    sums = {a + b: F.sum(F.col("n") * F.col(f"d{a}") * F.col(f"d{b}")).over(own) for a, b in ("xx", "yy", "xy", "xv", "yv")}
    solved = centred.withColumns(sums).withColumn("det", F.col("xx") * F.col("yy") - F.col("xy") * F.col("xy"))
    wave = (
        F.col("dx") * (F.col("xv") * F.col("yy") - F.col("yv") * F.col("xy")) + F.col("dy") * (F.col("yv") * F.col("xx") - F.col("xv") * F.col("xy"))
    ) / F.col("det") + F.col("mean") - F.col("dv")
    # A wave passes through the means of one or two days of the year.
    course = solved.withColumn("expected", F.when(F.col("seasons") < 3, F.col("mean")).otherwise(wave))
    apart = F.col("mean") - F.col("expected")
    within = (F.col("n") * F.col("squares") - F.col("total") * F.col("total")) / F.col("n")
    spread = F.sqrt(F.sum(within + F.col("n") * apart * apart).over(own) / F.col("all_n"))
    expected = course.select(*series, "season", "expected", spread.alias("spread"))
    gap = F.col("value") - F.col("expected")
    return readings.withColumn("season", season).join(expected, [*series, "season"]).where(
        (F.abs(gap) > spreads * F.col("spread")) & (F.abs(gap) >= least)
    ).select(*series, "obs_date", "value", "expected", (gap / F.col("spread")).alias("deviation"))


def run_min_temperature_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    return min_temperature_by_station(_weather(spark, base_dir, ["station_id", "entry_type", "value"]))


def run_max_temperature_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    return max_temperature_by_station(_weather(spark, base_dir, ["station_id", "entry_type", "value"]))


def run_daily_temperature_range(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_temperature_range(_weather(spark, base_dir, ["station_id", "obs_date", "entry_type", "value"]))


def run_monthly_precipitation(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_precipitation(_weather(spark, base_dir))


def run_weather_quality_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather_quality_quarantine(_weather(spark, base_dir))


def run_weather_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    return weather_corrections(_weather(spark, base_dir, ["station_id", "obs_date", "entry_type", "value"]))


def run_station_temperature_percentiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_temperature_percentiles_approx(_weather(spark, base_dir, ["station_id", "entry_type", "value"]))


def run_daily_temperature_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_temperature_series(read_table(spark, base_dir, "weather", ["station_id", "obs_date", "entry_type", "value", "q_flag"]))


def run_temperature_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return temperature_anomalies(read_table(spark, base_dir, "weather", ["station_id", "obs_date", "entry_type", "value", "q_flag"]))


def run_rolling_7day_mean_tmax(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling_7day_mean_tmax(_weather(spark, base_dir, ["station_id", "obs_date", "entry_type", "value"]))


def run_station_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_coverage(_weather(spark, base_dir, ["station_id", "obs_date", "entry_type", "value"]))


def run_coldest_day_per_station(spark: SparkSession, base_dir: str) -> DataFrame:
    return coldest_day_per_station(_weather(spark, base_dir, ["station_id", "obs_date", "entry_type", "value"]))


_F_SQL = "FLOOR(({v}::DOUBLE * 0.1::DOUBLE * (9.0::DOUBLE / 5.0::DOUBLE) + 32.0::DOUBLE) * 100.0::DOUBLE + 0.5::DOUBLE) / 100.0::DOUBLE"

MIN_TEMPERATURE_SQL = f"""
SELECT station_id, MIN({_F_SQL.format(v='value')}) AS min_temp_f
FROM weather WHERE entry_type = 'TMIN' GROUP BY station_id
"""

MAX_TEMPERATURE_SQL = f"""
SELECT station_id, MAX({_F_SQL.format(v='value')}) AS max_temp_f
FROM weather WHERE entry_type = 'TMAX' GROUP BY station_id
"""

DAILY_TEMPERATURE_RANGE_SQL = """
SELECT station_id, obs_date, tmax, tmin, tmax - tmin AS spread FROM (
  SELECT station_id, obs_date,
         MAX(value) FILTER (WHERE entry_type = 'TMAX') AS tmax,
         MIN(value) FILTER (WHERE entry_type = 'TMIN') AS tmin
  FROM weather WHERE value IS NOT NULL GROUP BY ALL)
WHERE tmax IS NOT NULL AND tmin IS NOT NULL
"""

MONTHLY_PRECIPITATION_SQL = """
SELECT station_id, CAST(month(obs_date) AS INTEGER) AS month, SUM(value)::BIGINT AS total_prcp,
       CAST(COUNT(DISTINCT obs_date) AS INTEGER) AS days
FROM (SELECT DISTINCT * FROM weather WHERE entry_type = 'PRCP' AND value IS NOT NULL AND q_flag IS NULL)
GROUP BY ALL
"""

WEATHER_QUALITY_SQL = """
SELECT station_id, obs_date, entry_type, value, q_flag,
       CASE WHEN entry_type NOT IN ('TMAX','TMIN','PRCP','SNOW') THEN 'bad_type'
            WHEN value IS NULL THEN 'null_value' ELSE 'failed_check' END AS reason
FROM weather
WHERE entry_type NOT IN ('TMAX','TMIN','PRCP','SNOW') OR value IS NULL OR q_flag IS NOT NULL
"""

WEATHER_CORRECTIONS_SQL = """
SELECT station_id, obs_date, entry_type, COUNT(DISTINCT value)::BIGINT AS n_values,
       MIN(value) AS min_value, MAX(value) AS max_value
FROM weather WHERE value IS NOT NULL GROUP BY ALL HAVING COUNT(DISTINCT value) >= 2
"""

ROLLING_7DAY_MEAN_TMAX_SQL = """
WITH d AS (SELECT station_id, obs_date, SUM(value) AS s, COUNT(*) AS c
           FROM weather WHERE entry_type = 'TMAX' AND value IS NOT NULL GROUP BY ALL)
SELECT station_id, obs_date,
       CAST(SUM(c) OVER w AS BIGINT) AS n,
       SUM(s) OVER w / SUM(c) OVER w / 10.0 AS mean_tmax_c
FROM d
WINDOW w AS (PARTITION BY station_id ORDER BY obs_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

COLDEST_DAY_SQL = """
SELECT station_id, MIN(obs_date) AS obs_date, MIN(value) AS tmin FROM weather w
WHERE entry_type = 'TMIN' AND value IS NOT NULL
  AND value = (SELECT MIN(value) FROM weather x WHERE x.station_id = w.station_id
               AND x.entry_type = 'TMIN' AND x.value IS NOT NULL)
GROUP BY station_id
"""

STATION_COVERAGE_SQL = """
WITH d AS (
  SELECT station_id, obs_date,
         bool_or(entry_type = 'TMAX' AND value IS NOT NULL) AS has_tmax,
         bool_or(entry_type = 'TMIN' AND value IS NOT NULL) AS has_tmin,
         bool_or(entry_type = 'PRCP' AND value IS NOT NULL) AS has_prcp,
         bool_or(entry_type = 'SNOW' AND value IS NOT NULL) AS has_snow
  FROM weather GROUP BY station_id, obs_date
), g AS (
  SELECT *, obs_date - LAG(obs_date) OVER (PARTITION BY station_id ORDER BY obs_date) - 1 AS gap FROM d
)
SELECT station_id, COUNT(*)::BIGINT AS days_any,
       COUNT(*) FILTER (WHERE has_tmax)::BIGINT AS days_tmax,
       COUNT(*) FILTER (WHERE has_tmin)::BIGINT AS days_tmin,
       COUNT(*) FILTER (WHERE has_prcp)::BIGINT AS days_prcp,
       COUNT(*) FILTER (WHERE has_snow)::BIGINT AS days_snow,
       MIN(obs_date) AS first_day, MAX(obs_date) AS last_day,
       COALESCE(MAX(gap), 0)::INTEGER AS longest_gap_days
FROM g GROUP BY station_id
"""

DAILY_TEMPERATURE_SERIES_SQL = """
WITH readings AS (
  SELECT station_id, entry_type, obs_date, CASE entry_type WHEN 'TMAX' THEN MAX(value) ELSE MIN(value) END AS v
  FROM weather WHERE entry_type IN ('TMAX', 'TMIN') AND value IS NOT NULL AND q_flag IS NULL
  GROUP BY station_id, entry_type, obs_date),
spans AS (SELECT station_id, entry_type, MIN(obs_date) AS lo, MAX(obs_date) AS hi FROM readings GROUP BY station_id, entry_type),
days AS (SELECT station_id, entry_type, CAST(UNNEST(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS obs_date FROM spans)
SELECT d.station_id, d.entry_type, d.obs_date,
       CASE WHEN a.obs_date = d.obs_date THEN a.v
            ELSE a.v + CAST(b.v - a.v AS DOUBLE) * (d.obs_date - a.obs_date) / (b.obs_date - a.obs_date) END::DOUBLE AS value,
       a.obs_date <> d.obs_date AS filled
FROM days d
ASOF JOIN readings a ON d.station_id = a.station_id AND d.entry_type = a.entry_type AND d.obs_date >= a.obs_date
ASOF JOIN readings b ON d.station_id = b.station_id AND d.entry_type = b.entry_type AND d.obs_date <= b.obs_date
"""

TEMPERATURE_ANOMALIES_SQL = """
WITH r AS (SELECT DISTINCT station_id, entry_type, obs_date, value, cos(2 * pi() * dayofyear(obs_date) / 365) AS x, sin(2 * pi() * dayofyear(obs_date) / 365) AS y
           FROM weather WHERE entry_type IN ('TMAX', 'TMIN') AND value IS NOT NULL AND q_flag IS NULL),
s AS (SELECT station_id, entry_type, AVG(x) AS mx, AVG(y) AS my, AVG(value) AS mv, var_pop(x) AS xx, var_pop(y) AS yy,
             covar_pop(x, y) AS xy, covar_pop(x, value) AS xv, covar_pop(y, value) AS yv
      FROM r GROUP BY ALL HAVING COUNT(DISTINCT obs_date) >= 30),
e AS (SELECT r.*, mv + ((x - mx) * (xv * yy - yv * xy) + (y - my) * (yv * xx - xv * xy)) / (xx * yy - xy * xy) AS expected
      FROM r JOIN s USING (station_id, entry_type)),
d AS (SELECT *, sqrt(AVG((value - expected) ** 2) OVER (PARTITION BY station_id, entry_type)) AS spread FROM e)
SELECT station_id, entry_type, obs_date, value, expected, (value - expected) / spread AS deviation
FROM d WHERE abs(value - expected) > 3 * spread AND abs(value - expected) >= 1
"""
