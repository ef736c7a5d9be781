"""Cutting the plan of iterative jobs with reliable checkpoints in the shared folder.

An iterative job (graph search, label propagation, power iteration) would otherwise
carry an ever-growing plan from round to round. Checkpointing each round's state into
``spark.checkpoint.dir`` cuts the plan and survives the loss of any executor (the state
is read back from shared storage, not recomputed). Metrics the driver needs to steer the
loop are gathered by ``Observation`` in the same action that fills the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation

from kestrel.session import checkpoint_root


def materialize(df: DataFrame, label: str, metrics: dict[str, Column] | None = None) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` into the shared checkpoint folder; return the checkpointed frame
    and the values of ``metrics`` (aggregate expressions over ``df``) from the same run."""
    checkpoint_root(df.sparkSession)
    observation = None
    if metrics:
        observation = Observation(label)
        df = df.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    # Persisting first lets the checkpoint write read the cached rows instead of computing
    # the plan a second time; the cache is released once the checkpoint is in place.
    df = df.persist()
    saved = df.checkpoint(eager=True)
    df.unpersist()
    values = dict(observation.get) if observation is not None else {}
    return saved, values
