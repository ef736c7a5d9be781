"""Checks on the lookup tables that name movies and characters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.relational import duplicate_keys
from kestrel.sources.tables import read_table


def duplicate_lookup_keys(movies: DataFrame, hero_names: DataFrame) -> DataFrame:
    """``(lookup, id, n)`` for every id held by more than one row of a lookup table.

    Any row here must stop a job that joins the lookup, since a repeated id would
    duplicate the facts it names."""
    movie_ids = duplicate_keys(movies.select(F.col("item_id").alias("id")), "id").select(F.lit("movies").alias("lookup"), "id", "n")
    hero_ids = duplicate_keys(hero_names.select(F.col("hero_id").alias("id")), "id").select(F.lit("hero_names").alias("lookup"), "id", "n")
    return movie_ids.unionByName(hero_ids)


def run_duplicate_lookup_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_lookup_keys(
        read_table(spark, base_dir, "movies", ["item_id"]), read_table(spark, base_dir, "hero_names", ["hero_id"])
    )


DUPLICATE_LOOKUP_KEYS_SQL = """
SELECT 'movies' AS lookup, item_id AS id, COUNT(*)::BIGINT AS n FROM movies GROUP BY item_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'hero_names', hero_id, COUNT(*)::BIGINT FROM hero_names GROUP BY hero_id HAVING COUNT(*) > 1
"""
