"""Mixing sources to target shares by repeating their documents.

Each source gets a target number of words. Its *rate* is that target divided by the words it has, and
each of its documents is emitted ``floor(rate)`` times, plus once more with the remaining fraction as
its probability. Chance is a hash of the document's id and the seed, so runs agree and no document
needs to know of the others.

A few very long documents can throw such draws off. The share of draws that count as hits is
therefore set per source: the draws are laid out in 4,096 steps, and the step taken is the one at which
the words drawn come closest to the fraction asked for. With many documents this is the fraction itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.materialize import materialize
from kestrel.operators.ordering import running_count

STEPS = 4096


def word_count(text: Column) -> Column:
    """How many words, parted by ASCII white space, a text has; none for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _source_key(source: Column) -> Column:
    """The source as a text that is never null and sorts by code point, with null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source))


def cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``sources (_source, ...)`` with ``weight``: the given weights in turn, in order of ``_source``."""
    numbered = running_count(sources, "_source", F.lit(True), "_number")
    place = F.pmod(F.col("_number") - 1, F.lit(len(weights))).cast("int") + 1
    return numbered.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place)).drop("_number")


def share_out(sources: DataFrame, total: float, most: float) -> DataFrame:
    """``sources (source_size, weight, ...)`` with ``target``: ``total`` words shared by weight.

    No target exceeds ``most`` times the source's size; what is over goes to the other sources by weight,
    until none is above. If all sources reach their limits, the targets sum to less than ``total``.
    """
    limit = F.col("source_size") * F.lit(float(most))
    per_weight, full = 0.0, -1
    while True:
        # Full sources stay full, as the words per weight only grow; the loop ends when none is added.
        above = limit <= F.col("weight") * F.lit(per_weight)
        seen = sources.agg(
            F.count(F.when(above, 1)).alias("full"),
            F.coalesce(F.sum(F.when(above, limit)), F.lit(0.0)).alias("taken"),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0)).alias("open"),
        ).first()
        if seen["full"] == full or not seen["open"]:
            return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(per_weight)) if seen["open"] else limit)
        full, per_weight = seen["full"], (total - seen["taken"]) / seen["open"]


def repetitions(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often each of ``docs (doc_id, text, source)`` goes into the mix.

    ``weights`` are given to the sources in turn, sources sorted by code point and null last; the mix takes
    ``share`` times all words, but at most ``most`` times those of a source. Returns ``doc_id``, ``size`` (the
    document's words), ``source_size``, ``target`` (its source's words and target) and ``copies``. Documents
    without words count none and are drawn like the others. Rows that share a doc_id share their draw.
    """
    step = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(STEPS)).cast("int")
    sized, _ = materialize(docs.select("doc_id", _source_key(F.col("source")).alias("_source"), word_count(F.col("text")).alias("size"), step.alias("_step")), "document-sizes")
    # At most STEPS rows per source, however many documents it has.
    steps, seen = materialize(sized.groupBy("_source", "_step").agg(F.sum("size").alias("_words")), "source-steps", {"words": F.sum("_words")})
    sources, _ = materialize(cyclic_weights(steps.groupBy("_source").agg(F.sum("_words").alias("source_size")), weights), "source-weights")
    planned = share_out(sources, share * (seen.get("words") or 0), most).drop("weight")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    planned = planned.withColumn("_whole", F.floor(rate)).withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size"))
    # Drawing the documents of the first steps takes their words; the last step is the one that ends nearest to the rest.
    drawn = steps.withColumn("_drawn", F.sum("_words").over(Window.partitionBy("_source").orderBy("_step")))
    off = F.abs(F.col("_drawn") - F.col("_rest"))
    last = drawn.join(planned, "_source").where(off < F.col("_rest")).groupBy("_source").agg(F.min(F.struct(off, "_step"))["_step"].alias("_last"))
    again = F.coalesce(F.col("_step") <= F.col("_last"), F.lit(False)).cast("bigint")
    rates = steps.join(planned.join(last, "_source", "left"), "_source").withColumn("copies", F.col("_whole") + again)
    # Joined by source and step, which spreads the documents of a large source over many keys.
    return sized.join(rates, ["_source", "_step"]).select("doc_id", "size", "source_size", "target", "copies")


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: the rows of ``docs`` repeated as ``repetitions`` says, with all their columns.

    Takes the settings of ``repetitions``. ``doc_id`` must be unique and not null."""
    often = repetitions(docs, **settings).where("copies > 0").select(F.col("doc_id").alias("_id"), F.sequence(F.lit(1), F.col("copies").cast("int")).alias("_copies"))
    # Rows travel whole, so that no name of theirs can clash.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    copies = rows.join(often, F.col("_row.doc_id") == F.col("_id")).select("_row", F.explode("_copies"))
    return copies.select("_row.*")


def run_mix_sources(spark, base_dir: str) -> DataFrame:
    """How many words of each document of the ``documents`` table the mix takes."""
    drawn = repetitions(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
