"""Station coverage on hand-made readings with gaps, null values, repeats and dirty labels."""

import datetime as dt

from kestrel.plans import weather


def d(day):
    return dt.date(1800, 1, day)


def test_coverage_counts_days_types_and_longest_gap(spark):
    rows = [
        ("S1", d(1), "TMAX", 10), ("S1", d(1), "TMIN", 1), ("S1", d(1), "TMIN", 1),
        ("S1", d(2), "PRCP", None),  # a row without a value still covers the day
        ("S1", d(6), "tmin", 3),  # a dirty label covers the day but counts for no type
        ("S1", d(7), "SNOW", 0), ("S1", d(7), "TMAX ", 5),
        ("S2", d(3), "TMAX", 4),
    ]
    df = spark.createDataFrame(rows, "station_id string, obs_date date, entry_type string, value int")
    got = {r.station_id: r.asDict() for r in weather.station_coverage(df).collect()}
    assert got["S1"] == {
        "station_id": "S1", "days_any": 4, "days_tmax": 1, "days_tmin": 1, "days_prcp": 0, "days_snow": 1,
        "first_day": d(1), "last_day": d(7), "longest_gap_days": 3,
    }
    assert got["S2"] == {
        "station_id": "S2", "days_any": 1, "days_tmax": 1, "days_tmin": 0, "days_prcp": 0, "days_snow": 0,
        "first_day": d(3), "last_day": d(3), "longest_gap_days": 0,
    }
