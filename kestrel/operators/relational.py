"""Keyed aggregates, orderings, top-k and row checks as DataFrame operators.

Every aggregate is a single ``groupBy().agg()``, which Spark plans as a partial
(map-side) aggregate, one hash exchange on the key and a final aggregate. A hot key is
therefore reduced to one row per task before the shuffle, however skewed the input is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.numeric import MONEY, cents


def count_by_key(df: DataFrame, key: str | Sequence[str], name: str = "n") -> DataFrame:
    """Rows per distinct key value; null keys form one group."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def int_mean_by_key(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Sum and count of the non-null ``value`` per key in one pass, then their quotient
    truncated toward zero (``-7 div 2`` is ``-3``) in 64 bits; null for an all-null group."""
    agg = df.groupBy(key).agg(F.sum(value).alias("_sum"), F.count(value).alias("_cnt"))
    return agg.select(key, F.expr("_sum div _cnt").cast("bigint").alias(name))


def money_sum_by_key(df: DataFrame, key: str | Sequence[str], amount: str, name: str) -> DataFrame:
    """Exact sum per key of the amounts rounded to cents; null when all amounts are null."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.sum(cents(amount)).cast(MONEY).alias(name))


def ordered(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Total ascending order with nulls first (the report order used throughout)."""
    return df.orderBy(*[(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in cols])


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based ``rank`` column.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: each task keeps its own k
    best rows and only those reach the final merge, so no global sort is needed. The
    numbering window then sees at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(rank_name, *[c for c in best.columns])


def one_row_per_measure(df: DataFrame, measure: str, key: str) -> DataFrame:
    """One representative per distinct measure value: the smallest key having it."""
    return df.groupBy(measure).agg(F.min(key).alias(key))


def duplicate_keys(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Key values that occur in more than one row, with their number of rows."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


class DuplicateKey(ValueError):
    """A lookup table holds a key in more than one row."""


def assert_unique(dim: DataFrame, key: str, what: str) -> None:
    """Raise :class:`DuplicateKey` when ``key`` repeats in ``dim``.

    The check reads only the key column and is a hash aggregate (partial per task, then
    one exchange); it stops at the first repeated key found."""
    repeated = duplicate_keys(dim.select(key), key).select(key).limit(1).collect()
    if repeated:
        raise DuplicateKey(f"{what} holds {key} {repeated[0][0]} more than once")


def unique_lookup(dim: DataFrame, key: str, values: Sequence[str], what: str) -> DataFrame:
    """The lookup ``dim`` restricted to ``key`` and ``values``, after checking that no key
    repeats (a repeat would duplicate the facts joined to it). The table itself goes to
    the join unaggregated, so Spark can broadcast it straight from the scan when small."""
    assert_unique(dim, key, what)
    return dim.select(key, *values)


def lookup_join(facts: DataFrame, dim: DataFrame, on: str, how: str = "left") -> DataFrame:
    """Many-to-one join of ``facts`` to a lookup table.

    No broadcast is forced: Spark broadcasts the lookup only when its estimated size is
    under ``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution re-checks that
    against the measured size at run time, falling back to a sort-merge join otherwise,
    so a lookup that grows with the data never has to fit in one executor.
    """
    return facts.join(dim, on=on, how=how)


def exact_duplicates(df: DataFrame, name: str = "copies") -> DataFrame:
    """Rows occurring more than once (all columns equal, null matching null), with their count."""
    cols = df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def first_reason(rules: Sequence[tuple[Column, str]]) -> Column:
    """The reason of the first rule whose condition holds, null when none does.

    A null condition counts as not holding.
    """
    expr = None
    for cond, reason in rules:
        hit = F.coalesce(cond, F.lit(False))
        expr = F.when(hit, F.lit(reason)) if expr is None else expr.when(hit, F.lit(reason))
    return expr


def split_quarantine(df: DataFrame, rules: Sequence[tuple[Column, str]], reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into clean rows and quarantined rows tagged with their first failing rule.

    Both outputs derive from one tagged plan; write them with one scan each or cache the
    tagged input when both are materialised in one job.
    """
    tagged = df.withColumn(reason, first_reason(rules))
    clean = tagged.where(F.col(reason).isNull()).drop(reason)
    quarantined = tagged.where(F.col(reason).isNotNull())
    return clean, quarantined
