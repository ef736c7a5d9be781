"""Near-duplicate embeddings, found with cross-polytope hashing.

A vector is rotated at random (three rounds of random signs and a fast Hadamard transform) and
hashed to the axis it then lies closest to. Each vector enters the buckets of its two closest axes
(multiprobe). Vectors of cosine 0.98 share a bucket of one rotation in 97 of 100 cases and miss all
tables about once in a million. Large tables combine several rotations per bucket, so that the
buckets stay small as the data grows.

Every pair in a bucket is verified by its exact cosine. Pairs are counted where they first meet
and never leave the task: a bucket returns link counts and enough links to join its groups. Equal
vectors are one node throughout, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text import mix, table
from kestrel.operators.graph import component_labels
from kestrel.operators.materialize import materialize

COSINE = 0.98
PROBES = 2


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(n, -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return rows


def closest_axes(vectors: np.ndarray, seed: int, probes: int = PROBES) -> np.ndarray:
    """For each vector the ``probes`` closest of the signed axes after the rotation of ``seed``."""
    width = max(8, 1 << (vectors.shape[1] - 1).bit_length())
    turned = np.zeros((len(vectors), width))
    turned[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, width))
    for own in signs:
        turned = hadamard(turned * own) / math.sqrt(width)
    axes = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :probes]
    return 2 * axes + (np.take_along_axis(turned, axes, axis=1) > 0)


def bucket_codes(vectors: np.ndarray, tables: int, rotations: int) -> np.ndarray:
    """``tables`` x ``PROBES ** rotations`` bucket codes per vector; codes name their table."""
    codes = []
    for number in range(tables):
        own = np.full((len(vectors), 1), number, np.uint64)
        for turn in range(rotations):
            axes = closest_axes(vectors, number * rotations + turn).astype(np.uint64)
            own = mix((own[:, :, None] << np.uint64(16)) + axes[:, None, :] + np.uint64(1)).reshape(len(vectors), -1)
        codes.append(own)
    return np.stack(codes, axis=1).view(np.int64)


def verified_links(left: np.ndarray, right: np.ndarray, codes: tuple[np.ndarray, np.ndarray], bucket: int, same: bool, step: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of the links between rows of two sets of unit vectors (of one set if ``same``): both
    positions, and whether ``bucket`` is the first that the two share."""
    for at in range(0, len(left), step):
        i, j = np.nonzero(left[at:at + step] @ right.T >= COSINE)
        i += at
        if same:
            i, j = i[i < j], j[i < j]
        for part in range(0, len(i), 50_000):
            a, b = i[part:part + 50_000], j[part:part + 50_000]
            shared = (codes[0][a][:, :, :, None] == codes[1][b][:, :, None, :]).any(axis=3)
            first = np.where(shared, codes[0][a], np.iinfo(np.int64).max).reshape(len(a), -1).min(axis=1)
            yield a, b, first == bucket


def _usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, label, vector)`` with the vector as 32-bit floats, or null if it links with nothing."""
    out = pa.schema([("vec_id", pa.int64()), ("label", pa.int32()), ("vector", pa.binary())])

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = []
            for label, values in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                row = np.array(values if values is not None and label is not None else [], np.float32) + np.float32(0)
                found.append(row.tobytes() if len(row) and np.isfinite(row).all() and row.any() else None)
            yield table(out, [part.column(0), part.column(1), found])

    return vectors.select("vec_id", F.col("label").cast("int"), F.col("embedding").cast("array<float>")).mapInArrow(read, "vec_id bigint, label int, vector binary")


def _unit(values: list[bytes]) -> np.ndarray:
    rows = np.stack([np.frombuffer(v, np.float32) for v in values]).astype(np.float64)
    # Scaled first, so that squares of very large or small components stay finite.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def similar_vectors(vectors: DataFrame, bucket_size: int = 500, block: int = 4_000) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors (vec_id, embedding, label)``.

    Vectors of one label and length link if their cosine is 0.98 or more. Null, zero and non-finite
    vectors and those without a label link with nothing. Repeated rows link with each other.
    ``bucket_size`` is the size of bucket aimed at, ``block`` bounds the vectors compared at a time.
    """
    rows, _ = materialize(_usable(vectors), "usable-vectors")
    nodes = rows.where("vector is not null").groupBy("label", "vector").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"))
    nodes, _ = materialize(nodes.withColumn("node", F.xxhash64("label", "vector")), "distinct-vectors")
    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    rotations = max(1, math.ceil(math.log(max(largest, 1) / bucket_size, 64)))
    tables = rotations + 3
    coded = pa.schema([("label", pa.int32()), ("width", pa.int32()), ("node", pa.int64()), ("copies", pa.int64()), ("vector", pa.binary()), ("codes", pa.list_(pa.int64()))])

    def code(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            label, node, copies, vector = (c.to_pylist() for c in part.columns)
            widths = np.array([len(v) for v in vector])
            for width in np.unique(widths):
                own = np.flatnonzero(widths == width)
                codes = bucket_codes(_unit([vector[i] for i in own]), tables, rotations).reshape(len(own), -1)
                yield table(coded, [*([c[i] for i in own] for c in (label, [width] * len(label), node, copies, vector)), codes.tolist()])

    hashed = nodes.select("label", "node", "copies", "vector").mapInArrow(code, "label int, width int, node bigint, copies bigint, vector binary, codes array<bigint>")
    members = hashed.withColumn("bucket", F.explode("codes"))
    key = ["label", "width", "bucket"]
    sizes = hashed.select("label", "width", F.explode("codes").alias("bucket")).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    # A large bucket is cut into blocks, and every two blocks meet in one task.
    placed = members.join(sizes.where("n > 1"), key).withColumn("blocks", F.ceil(F.col("n") / block).cast("int"))
    placed = placed.withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = placed.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other", "blocks", "n")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        low, high, bucket = (int(group[c].iloc[0]) for c in ("low", "high", "bucket"))
        sides = [np.flatnonzero(group["own"] == side) for side in (low, high)]
        unit, node, copies = _unit(list(group["vector"])), group["node"].to_numpy(), group["copies"].to_numpy()
        codes = np.array(group["codes"].tolist(), np.int64).reshape(len(group), tables, -1)
        links, root = np.zeros(len(group), np.int64), np.arange(len(group))
        for a, b, first in verified_links(unit[sides[0]], unit[sides[1]], (codes[sides[0]], codes[sides[1]]), bucket, low == high):
            a, b = sides[0][a], sides[1][b]
            np.add.at(links, a[first], copies[b[first]])
            np.add.at(links, b[first], copies[a[first]])
            while (apart := root[a] != root[b]).any():
                # Each root points to the smallest that it meets, and members follow their root.
                np.minimum.at(root, np.maximum(root[a], root[b])[apart], np.minimum(root[a], root[b])[apart])
                while (root != root[root]).any():
                    root = root[root]
        told = (links > 0) | (root != np.arange(len(root)))
        return pd.DataFrame({"node": node[told], "links": links[told], "other": node[root[told]]})

    found, _ = materialize(met.groupBy(*key, "low", "high").applyInPandas(compare, "node bigint, links bigint, other bigint"), "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = component_labels(found.where("node != other").select(F.col("node").alias("a"), F.col("other").alias("b"))).join(nodes.select("node", "first"), "node")
    named = linked.join(linked.groupBy("component").agg(F.min("first").alias("component_id")), "component").select("node", "component_id")
    known = nodes.join(counts, "node", "left").join(named, "node", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first").alias("component_id")
    )
    joined = rows.join(known, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return joined.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def run_similar_vectors(spark, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return similar_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
