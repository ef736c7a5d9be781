"""From raw documents to packed training sequences, one stage after the other.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, base_dir)``, works on all documents
that the stage before it kept, and returns documents with the same columns; the last one returns
the packed pieces. ``run`` writes every stage's result as Parquet and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.contamination import drop_contaminated
from kestrel.llm.jaccard_join import keep_one_per_group
from kestrel.llm.pattern_packing import pack_by_patterns
from kestrel.llm.repeated_lines import drop_repeated_lines
from kestrel.llm.tokens import read_definition
from kestrel.llm.toxic_spans import fit, keep_civil
from kestrel.session import scratch_location


def toxicity(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop toxic documents, by a model fitted on the ``labels`` table."""
    return keep_civil(docs, fit(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))


def lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of lines that an earlier document holds."""
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table."""
    return drop_contaminated(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_by_patterns(docs, read_definition("word_bpe_49k.json"))


STAGES = [
    ("toxicity", toxicity),
    ("lines", lines),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    place = scratch_location(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(os.path.join(place, name))
        docs = spark.read.parquet(os.path.join(place, name))
    return docs
