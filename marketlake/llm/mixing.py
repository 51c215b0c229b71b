"""Mix document sources to target weights by capped water-filling, then sample whole documents.

Each source asks for a share of the total in proportion to its weight but may be repeated at most
``max_epochs`` times.  Sources that would exceed this cap are clamped to it and their excess goes to
the others, in proportion to weight, until none is above its cap.  Sorted by cap per weight, the
clamped sources are a prefix, so the final state needs one running sum over the source table.

A source's target then becomes repetitions: every document is taken ``floor(target / size)`` times,
and a seeded sample of its documents once more.  The sample is drawn in random groups of about
``GROUP_ROWS`` documents, each filled to its own share of the target, so a source that holds a third of
the corpus is spread over many tasks and still meets its target closely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.common import join_same, stored, word_count
from marketlake.sources.tables import read_table

GROUP_ROWS = 1000


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of (source, source_size, weight); it sums to ``share`` of all sizes unless all are capped."""
    order = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sources.withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("_total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_filled", F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn("_open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("_level", (F.col("_total") - F.col("_filled")) / F.col("_open"))
        .withColumn("_clamped", F.col("_cap") <= F.col("_level") * F.col("weight"))
        .withColumn("_level", F.min(F.when(~F.col("_clamped"), F.struct("_filled", "_level"))).over(everything)["_level"])
        .withColumn("target", F.when(F.col("_clamped"), F.col("_cap")).otherwise(F.col("_level") * F.col("weight")))
        .select(*sources.columns, "target")
    )


def _fill(units: DataFrame, seed: int) -> DataFrame:
    """Choose units (one row per distinct document) for one more repetition, group by group.

    Within a group the documents come in seeded order and are taken while they fit.  The first that does not is
    taken with a probability equal to the part of it that fits, so that long documents have their chance as well
    and the expected size is the one asked for.
    """
    groups = (
        units.withColumn("_draw", F.xxhash64(F.lit(seed), "doc_id", "size"))
        .withColumn("_group", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "size"), F.ceil(F.col("_rows") / GROUP_ROWS)))
        .withColumn("chance", (F.pmod(F.xxhash64(F.lit(seed + 2), "doc_id", "size"), F.lit(1 << 30)) + 0.5) / (1 << 30))
        .groupBy("source", "_group", "_part")
        .agg(F.array_sort(F.collect_list(F.struct("_draw", "doc_id", "size", "copies", "chance"))).alias("_docs"))
        .withColumn("_need", F.expr("_part * aggregate(_docs, 0D, (s, d) -> s + d.size * d.copies)"))
        .withColumn(
            "_extra",
            F.expr(
                """
                aggregate(
                  _docs,
                  named_struct('need', _need, 'taken', cast(array() AS array<boolean>)),
                  (s, d) -> named_struct(
                    'need', greatest(s.need - d.size * d.copies, 0D),
                    'taken', array_append(s.taken, d.size > 0 AND d.chance * d.size * d.copies < s.need)),
                  s -> s.taken)
                """
            ),
        )
    )
    pairs = groups.select("source", F.explode(F.arrays_zip("_docs", "_extra")).alias("_d"))
    return pairs.select("source", "_d._docs.doc_id", "_d._docs.size", F.col("_d._extra").cast("int").alias("_more"))


def plan_mix(
    docs: DataFrame, weights: Column, share: float = 1.5, max_epochs: float = 2.0, seed: int = 7
) -> DataFrame:
    """Decide how often the mix takes each document.

    ``docs`` needs doc_id, source and size (long).  ``weights`` is a positive expression over the source
    table's columns ``source``, ``source_size`` and ``place`` (1-based rank of the source by code point,
    null last).  ``share`` is the size of the mix as a part of the corpus.  The result has one row per
    distinct (source, doc_id, size) with source_size, target and ``repeats``.  Repeated rows are decided
    together, null is a source of its own, and documents of size 0 are never needed to fill a target.
    """
    units = stored(docs.groupBy("source", "doc_id", "size").agg(F.count(F.lit(1)).alias("copies")))
    sources = (
        units.groupBy("source")
        .agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"), F.count(F.lit(1)).alias("_rows"))
        .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", weights.cast("double"))
    )
    filled = water_fill(sources, share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(
        filled.withColumn("_whole", F.floor(epochs + F.lit(1e-9)).cast("int")).withColumn(
            "_part", F.greatest(epochs - F.col("_whole"), F.lit(0.0))
        )
    )
    joined = join_same(units, targets, ["source"])
    more = _fill(joined, seed)
    return join_same(joined, more, ["source", "doc_id", "size"], "left").select(
        "source", "doc_id", "size", "source_size", "target",
        (F.col("_whole") + F.coalesce("_more", F.lit(0))).alias("repeats"),
    )


def mix(docs: DataFrame, weights: Column, share: float = 1.5, max_epochs: float = 2.0, seed: int = 7) -> DataFrame:
    """The mixed corpus: each document as often as :func:`plan_mix` takes it, with the columns of ``docs``."""
    sized = docs.select(F.struct(*docs.columns).alias("_doc"), "source", "doc_id", word_count(docs["text"]).alias("size"))
    plan = plan_mix(sized.select("source", "doc_id", "size"), weights, share, max_epochs, seed).where("repeats > 0")
    taken = join_same(sized, plan, ["source", "doc_id", "size"])
    return taken.select("_doc", F.explode(F.sequence(F.lit(1), "repeats"))).select("_doc.*")


def rotating_weights() -> Column:
    """Weights 3, 1, 2, 3, 1, 2, ... by the source's place."""
    return F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("place") - 1) % 3 + 1)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of each document of ``<root>/documents.parquet``."""
    docs = read_table(spark, root, "documents")
    sized = stored(docs.select("source", "doc_id", word_count(docs["text"]).alias("size")))
    plan = plan_mix(sized, rotating_weights())
    return join_same(sized, plan, ["source", "doc_id", "size"]).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats",
    )
