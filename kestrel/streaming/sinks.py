"""Keyed output tables of streams, kept as a log of changes.

Each micro-batch writes the rows it changed, one per key, and readers take the latest row of each key.
Every ``COMPACT_AFTER`` batches the table is first written out as a new version, and the log starts
anew behind it, so readers open a bounded number of files however long the stream runs. Files
of older versions stay until a retention job removes them.

Re-running a batch after a failure rewrites exactly its own part of the log, so delivery is idempotent. A
stream started with a new checkpoint counts its batches from zero again; it gets a higher run number,
and its rows win over those of earlier runs.

Layout: ``v=<n>`` holds version ``n``, ``log/after=<n>/run=<r>/epoch=<e>`` the changes since, and
``_runs/<r>-<query>`` which query a run belongs to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.versions import children, latest_version, make_folder, publish

# Batches whose changes are kept apart before they are merged into a new version.
COMPACT_AFTER = 20

_ORDER = ["run", "epoch"]


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the stream that keeps its progress in ``checkpoint``; it survives restarts."""
    return spark.read.json(f"{checkpoint}/metadata", schema="id string").first()["id"]


def _run(spark: SparkSession, path: str, query: str) -> int:
    """The run number of a query, a new one if this is its first batch."""
    known = dict(reversed(name.split("-", 1)) for name in children(spark, f"{path}/_runs"))
    if query not in known:
        known[query] = str(max(map(int, known.values()), default=0) + 1)
        make_folder(spark, f"{path}/_runs/{known[query]}-{query}")
    return int(known[query])


def _changes(spark: SparkSession, path: str) -> DataFrame | None:
    """Every row that may still be a key's latest, with its run and epoch."""
    version, parts = latest_version(spark, path), []
    if version:
        parts.append(spark.read.parquet(f"{path}/v={version}"))
    if children(spark, f"{path}/log/after={version}"):
        parts.append(spark.read.parquet(f"{path}/log/after={version}").withColumns({c: F.col(c).cast("bigint") for c in _ORDER}))
    return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0] if parts else None


def _latest(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in changes.columns if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*_ORDER)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def write_upserts(batch: DataFrame, epoch: int, path: str, keys: Sequence[str], query: str) -> None:
    """Add the rows that batch ``epoch`` of ``query`` changed, one per key."""
    spark = batch.sparkSession
    run, version = _run(spark, path, query), latest_version(spark, path)
    own = f"{path}/log/after={version}"
    epochs = {(r, e) for r in children(spark, own) for e in children(spark, f"{own}/{r}") if e.startswith("epoch=")}
    if len(epochs) >= COMPACT_AFTER and (f"run={run}", f"epoch={epoch}") not in epochs:
        publish(_latest(_changes(spark, path), keys), path)
        own = f"{path}/log/after={latest_version(spark, path)}"
    batch.write.mode("overwrite").parquet(f"{own}/run={run}/epoch={int(epoch)}")


def rows_before(spark: SparkSession, epoch: int, path: str, keys: Sequence[str], query: str) -> DataFrame | None:
    """The table as ``query`` alone had left it before batch ``epoch``; ``None`` before its first batch."""
    run, changes = _run(spark, path, query), _changes(spark, path)
    return None if changes is None else _latest(changes.where((F.col("run") == run) & (F.col("epoch") < epoch)), keys).drop(*_ORDER)


def current_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The keyed table at ``path``: each key with the values written last."""
    return _latest(_changes(spark, path), keys).drop(*_ORDER)
