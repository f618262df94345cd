"""Mix sources to target shares of a word budget.

Every document gets a hash-random key. Within each source the keys are cut into
equal ranges, whose word counts are summed across the cluster; running sums of
those ranges tell in which range a source's budget ends, and only that range is
sorted to find the document at the cut. A source short of its target is taken
whole once or more before the cut. The outcome per source is one row. The rows of
the few large sources are broadcast and those of the others joined by key, so no
source, however large, is sorted, held or joined in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.text import WORD
from fraudlens.operators.ranking import ranked
from fraudlens.session import cut_lineage

KEY_RANGES = 4096
# A source is large if it holds more than one part in so many of all rows and words: fewer than this many are.
LARGE_PARTS = 256


def text_size(text: Column) -> Column:
    """Number of words of a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def _key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def source_targets(totals: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """Add each source's ``target``: its weighted share of all words, at most ``most_repeats`` times its size.

    ``totals`` has ``source`` and ``source_size``. Sources take the weights in
    turn, in code point order with null last. What a source can't hold is
    shared among the others by weight until no target is above its limit: all
    open sources end at the same level of words per weight, found by raising
    the level with one small aggregate a step.
    """
    placed = ranked(totals, [F.col("source").asc_nulls_last()], name="_place")
    turn = F.pmod(F.col("_place") - 1, F.lit(len(weights))).cast("int")
    weighted = cut_lineage(
        placed.withColumn("_weight", F.array(*[F.lit(float(w)) for w in weights])[turn])
        .withColumn("_limit", F.col("source_size") * F.lit(float(most_repeats)))
        .drop("_place")
    )
    level = 0.0
    while True:
        full = F.col("_limit") < F.col("_weight") * F.lit(level)
        total, held, open_weight = weighted.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("_limit"))), F.sum(F.when(~full, F.col("_weight")))
        ).first()
        if not total or not open_weight:
            break
        higher = (total - (held or 0.0)) / open_weight
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return weighted.withColumn("target", F.least("_limit", F.col("_weight") * F.lit(level))).drop("_weight", "_limit")


def source_cuts(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: float = 3,
                seed: int = 7) -> DataFrame:
    """One row per source: its size, target, whole passes and the place where the last pass stops.

    ``sizes`` has ``doc_id``, ``source`` and ``size``. ``load`` is the number of
    the source's rows and words together.
    """
    keyed = sizes.select("source", "doc_id", "size", _key(seed).alias("_key")).withColumn(
        "_range", F.shiftright("_key", 52)
    )
    ranges = keyed.groupBy("source", "_range").agg(F.sum("size").alias("_words"), F.count(F.lit(1)).alias("_rows"))
    ranges = cut_lineage(ranges)
    totals = ranges.groupBy("source").agg(
        F.sum("_words").alias("source_size"), F.sum(F.col("_words") + F.col("_rows")).alias("load"))
    targets = source_targets(totals, weights, most_repeats)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = cut_lineage(
        targets.withColumn("passes", passes.cast("bigint")).withColumn(
            "_rest", F.floor("target").cast("bigint") - F.col("passes") * F.col("source_size")
        )
    )
    # At most KEY_RANGES rows a source.
    before = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    running = ranges.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
    rest = targets.where("_rest > 0").select(F.col("source").alias("_source"), "_rest")
    last = running.join(rest, F.col("source").eqNullSafe(F.col("_source"))).where(
        (F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_words") >= F.col("_rest"))
    ).select("_source", F.col("_range").alias("_last"), (F.col("_rest") - F.col("_before")).alias("_left"))
    # One range of keys a source is sorted. Repeated rows of a document share its place.
    near = keyed.join(last, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_last")))
    near = near.groupBy("_source", "_left", "_key", "doc_id").agg(
        F.sum("size").alias("_words"), F.count(F.lit(1)).alias("_rows")
    )
    upto = Window.partitionBy("_source").orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    cut = near.withColumn("_before", F.coalesce(F.sum("_words").over(upto), F.lit(0))).where(
        (F.col("_before") < F.col("_left")) & (F.col("_before") + F.col("_words") >= F.col("_left"))
    ).select(
        "_source", F.col("_key").alias("cut_key"), F.col("doc_id").alias("cut_doc"),
        F.floor((F.col("_left") - F.col("_before")) / F.col("_rows")).cast("bigint").alias("cut_words"),
    )
    return cut_lineage(targets.join(cut, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source", "_rest"))


def mix_sources(docs: DataFrame, cuts: DataFrame, seed: int = 7) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to documents that have ``size``.

    ``taken`` is the number of words the mix takes from the document, repeats
    counted: whole passes, one more if its key comes before its source's cut,
    and a part at the cut itself, so that a source's words meet its target to
    the word. Empty documents take nothing; repeated rows each count.
    """
    load = cuts.agg(F.sum("load")).first()[0] or 0
    is_large = F.col("load") * LARGE_PARTS > load
    own = lambda rows: rows.select(F.col("source").alias("_source"), *[
        F.col(c).alias(f"_{c}") for c in ("source_size", "target", "passes", "cut_key", "cut_doc", "cut_words")
    ])
    key = _key(seed)
    last = F.when(F.col("_cut_key").isNull(), F.lit(0))
    last = last.when((key < F.col("_cut_key")) | ((key == F.col("_cut_key")) & (F.col("doc_id") < F.col("_cut_doc"))),
                     F.col("size"))
    last = last.when(F.col("doc_id").eqNullSafe(F.col("_cut_doc")), F.least("size", "_cut_words")).otherwise(0)
    same = F.col("source").eqNullSafe(F.col("_source"))
    large, small = F.broadcast(own(cuts.where(is_large))), own(cuts.where(~is_large))
    others = docs.join(large.select("_source"), same, "left_anti")
    joined = docs.join(large, same).unionByName(others.join(small, same, "left"))
    return joined.withColumns({
        "source_size": F.col("_source_size"), "target": F.col("_target"),
        "taken": (F.col("size") * F.col("_passes") + last).cast("bigint"),
    }).drop(*small.columns)
