"""Reading the input tables with declared column types.

Each table is one Parquet dataset named ``<name>.parquet`` under a base folder. A job asks
for the columns it needs; the read fails before any work starts when one of them is
missing or has another type. Only the requested columns are selected, so Catalyst prunes
the scan to them and pushes later filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Declared layout of every table the jobs read, as Spark SQL type names.
TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "ratings": {"user_id": "bigint", "item_id": "bigint", "rating": "string", "rated_at": "timestamp"},
    "movies": {
        "item_id": "bigint",
        "title": "string",
        "release_date": "string",
        "video_release_date": "string",
        "url": "string",
        "genres": "array<string>",
    },
    "friends": {"person_id": "bigint", "name": "string", "age": "int", "num_friends": "bigint"},
    "weather": {
        "station_id": "string",
        "obs_date": "date",
        "entry_type": "string",
        "value": "int",
        "m_flag": "string",
        "q_flag": "string",
        "s_flag": "string",
        "obs_time": "string",
    },
    "purchases": {"customer_id": "bigint", "item_id": "bigint", "amount": "double"},
    "book_lines": {"line_id": "bigint", "line": "string"},
    "hero_links": {"hero_id": "bigint", "linked": "array<bigint>"},
    "hero_names": {"hero_id": "bigint", "label": "string"},
}


class SchemaMismatch(ValueError):
    """A needed input column is missing or has an unexpected type."""


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def check_columns(df: DataFrame, required: dict[str, str], what: str) -> None:
    """Raise :class:`SchemaMismatch` unless ``df`` has every column of ``required`` with its type."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = []
    for column, expected in required.items():
        if column not in actual:
            problems.append(f"missing column {column!r} ({expected})")
        elif actual[column] != expected:
            problems.append(f"column {column!r} is {actual[column]}, expected {expected}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``base_dir`` keeping ``columns`` (all declared ones by default).

    The file footer supplies the schema, which is checked against the declaration before
    the columns are selected.
    """
    declared = TABLE_SCHEMAS[name]
    wanted = list(columns) if columns is not None else list(declared)
    df = spark.read.parquet(table_path(base_dir, name))
    check_columns(df, {c: declared[c] for c in wanted}, f"table {name}")
    return df.select(*wanted)
