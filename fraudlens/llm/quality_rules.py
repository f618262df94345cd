"""Rule counts of documents, and a likelihood-ratio filter against trusted text.

The filter hashes each document's words (n-grams of length one) into a fixed
number of buckets. Bucket counts over trusted documents and over the whole corpus give two
multinomials; a document's score is the mean log ratio of the two over its
words, so length plays no part. Text that trusted documents never contain
scores far below zero. Everything runs in Spark's own expressions, one row at a
time; only the table of bucket counts, of fixed size, is gathered.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.text import SPACES, let, pieces

BUCKETS = 1 << 15
WINDOW = 8
# Mean log ratio below which a document is rejected.
LEAST_RATIO = -0.25


def _bucket(word: Column) -> Column:
    return F.xxhash64(word).bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def _run_hashes(w: Column, window: int) -> Column:
    """Hashes of all runs of ``window`` words (a power of two): each run's from those of its halves."""

    def joined(half: int):
        return lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + half)))

    hashes, half = F.transform(w, lambda x: F.xxhash64(x)), 1
    while half < window:
        hashes = let(hashes, joined(half))
        half *= 2
    return let(hashes, lambda h: F.slice(h, 1, F.size(h) - window + 1))


def repeated_words(w: Column, window: int = WINDOW) -> Column:
    """How many words lie in runs of ``window`` words that the text has twice or more, the first included."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def again(p: Column) -> Column:
            return F.filter(p, lambda x, k: F.coalesce(x["h"] == F.get(p, k - 1)["h"], F.lit(False))
                            | F.coalesce(x["h"] == F.get(p, k + 1)["h"], F.lit(False)))

        starts = F.array_sort(F.transform(let(placed, again), lambda x: x["i"]))
        first = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(starts, first, lambda a, s: F.struct(
            (s + window).alias("end"), (a["n"] + s + window - F.greatest(a["end"], s)).alias("n")), lambda a: a["n"])

    def count(v: Column) -> Column:
        return F.when(F.size(v) <= window, 0).otherwise(
            let(_run_hashes(v, window), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))

    return let(w, count)


def rule_counts(text: Column, cut: Column, w: Column) -> dict[str, Column]:
    """Plain counts of a text (null counts as empty); ``cut`` holds its pieces and ``w`` its words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return {
        "n_words": F.size(w).cast("bigint"),
        # All characters but the spaces, of which there is one between two pieces.
        "word_chars": (F.length(text) - F.size(cut) + 1).cast("bigint"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("bigint"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        "n_repeat_words": repeated_words(w).cast("bigint"),
    }


def rules_failed() -> Column:
    """Too short, or over 30% of the words repeated in runs."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of trusted to corpus share for each bucket, from every word of every document.

    ``trusted`` has the ``doc_id`` of each trusted document. Without any
    trusted document all ratios are 0, which keeps every document.
    """
    # Two bytes a word go through the join, not the text; merged at any size, as the trusted ids have no bound.
    hashed = docs.select("doc_id", F.transform(
        F.filter(pieces(F.col("text")), lambda x: x != ""), lambda x: _bucket(x).cast("smallint")).alias("b"))
    ids = trusted.select(F.col("doc_id").alias("_trusted")).distinct().hint("merge")
    grams = hashed.join(ids, F.col("doc_id") == F.col("_trusted"), "left").select(
        F.explode("b").alias("b"), F.col("_trusted").isNotNull().cast("int").alias("t"))
    rows = grams.groupBy("b").agg(F.count(F.lit(1)).alias("n"), F.sum("t").alias("t")).collect()  # BUCKETS rows at most
    n, t = sum(r.n for r in rows), sum(r.t for r in rows)
    out = [0.0] * BUCKETS
    if t:
        for r in rows:
            # A bucket's trusted share starts from its share of the corpus, worth one n-gram.
            out[r.b] = math.log((r.t + r.n / n) / (t + 1) / (r.n / n))
    return out


def likelihood_ratio(w: Column, ratios: list[float]) -> Column:
    """Mean log ratio over the n-grams of a text; 0 for a text without words."""
    table = F.split(F.lit(",".join(f"{x:.4g}" for x in ratios)), ",").cast("array<float>")
    total = F.aggregate(w, F.lit(0.0), lambda a, x: a + F.get(table, _bucket(x)))
    return F.when(F.size(w) == 0, 0.0).otherwise(total / F.size(w))


def judge(docs: DataFrame, trusted: DataFrame, least: float = LEAST_RATIO) -> DataFrame:
    """Add the rule counts, ``base_failed``, ``ratio`` and ``kept`` to documents.

    Null texts count as empty and fail the rules. Repeated rows are judged
    alike. Extra columns stay; columns named as the added ones are replaced.
    """
    ratios = log_ratios(docs, trusted)
    counted = docs.withColumn("_cut", pieces(F.col("text"))).withColumn("_words", F.filter("_cut", lambda x: x != ""))
    counted = counted.withColumns(rule_counts(F.col("text"), F.col("_cut"), F.col("_words")))
    judged = counted.withColumn("base_failed", rules_failed())
    ratio = F.when(~F.col("base_failed"), likelihood_ratio(F.col("_words"), ratios))
    return judged.withColumn("ratio", ratio).withColumn(
        "kept", ~F.col("base_failed") & (F.col("ratio") >= least)).drop("_cut", "_words")
