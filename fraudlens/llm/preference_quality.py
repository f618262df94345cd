"""Quality scores learnt from preferences between documents.

A preference is a pair of labelled documents of which one is good and the other
not. Under the Bradley-Terry model the better one wins with a probability that is
the logistic function of the difference of both scores, so the weights of a linear
score come from a logistic regression on feature differences. Scores of the
labelled documents then give the cut: the quantile below which as many of them
fall as are labelled bad.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.text import batches, word_hashes
from fraudlens.session import cut_lineage

# Character classes whose shares describe the look of a text.
CLASSES = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:'\"()-",
           b"!?", b"|", b"#$%&*@^~", b"<>[]{}=+/\\_`", bytes(range(128, 256)))


def features(texts: list[str]) -> np.ndarray:
    """One row a text: shares of character classes, word length, and how varied words and neighbours are."""
    coded = [t.encode("utf-8", "surrogatepass") for t in texts]
    table = np.zeros((256, len(CLASSES)))
    for k, members in enumerate(CLASSES):
        table[list(members), k] = 1
    bytes_ = np.array([np.bincount(np.frombuffer(c, np.uint8), minlength=256) for c in coded]).reshape(-1, 256)
    size = np.maximum(bytes_.sum(axis=1, keepdims=True), 1)
    words, counts = word_hashes(coded)
    ends = np.cumsum(counts)
    varied = np.zeros((len(texts), 4))
    for i, (n, end) in enumerate(zip(counts.tolist(), ends.tolist(), strict=True)):
        if n:
            own = words[end - n:end]
            times = np.unique(own, return_counts=True)[1]
            varied[i] = len(times) / n**0.9, times.max() / n, np.mean(own[1:] == own[:-1]) if n > 1 else 0, math.log1p(n)
    return np.hstack([bytes_ @ table / size, size / np.maximum(counts, 1)[:, None] / 10, varied])


def describe(docs: DataFrame) -> DataFrame:
    """``features`` in place of ``text``; null texts count as empty."""
    names = [c for c in docs.columns if c != "text"]
    schema = docs.select(*names, F.array().cast("array<double>").alias("features")).schema

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for first, last in batches(texts):
                found = features(texts[first:last])
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(first, last - first) for c in names],
                     pa.array(list(found), pa.list_(pa.float64()))], [*names, "features"])

    return docs.select(*names, "text").mapInArrow(run, schema)


def linear(values: Column, weights: list[float], shift: float = 0.0) -> Column:
    total = F.lit(float(shift))
    for k, w in enumerate(weights):
        total = total + F.get(values, k) * F.lit(float(w))
    return total


def fit_preferences(labelled: DataFrame, pairs: int = 50_000, penalty: float = 1e-4) -> list[float]:
    """Weights of the score from ``features`` and ``label`` (1 good, 0 bad).

    About ``pairs`` preferences are drawn evenly from all good-bad pairs: both
    sides are dealt into random slots and meet within them. Without documents
    of both kinds there is nothing to prefer, and no weights.
    """
    labelled = labelled.where("label in (0, 1)")
    good, bad = labelled.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    if not good or not bad:
        return []
    slots = max(1, good * bad // pairs)
    dealt = labelled.select("label", "features", F.pmod(F.xxhash64("doc_id"), F.lit(slots)).alias("slot"))
    better = dealt.where("label = 1").select("slot", F.col("features").alias("x"))
    worse = dealt.where("label = 0").select("slot", F.col("features").alias("y"))
    # Half of the pairs name the worse document first, so both outcomes occur.
    side = F.when(F.xxhash64("x", "y") % 2 == 0, 1.0).otherwise(-1.0)
    seen = better.join(worse, "slot").withColumn("side", side).select(
        F.greatest("side", F.lit(0.0)).alias("label"),
        array_to_vector(F.transform(F.zip_with("x", "y", lambda a, b: a - b), lambda d: d * F.col("side"))).alias("d"))
    seen = cut_lineage(seen)
    model = LogisticRegression(featuresCol="d", labelCol="label", fitIntercept=False, regParam=penalty, maxIter=50).fit(seen)
    return model.coefficients.toArray().tolist()


def score_quality(docs: DataFrame, labels: DataFrame, cut: float = 0.3) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``cut`` up) in place of ``text``.

    ``labels`` has ``doc_id`` and ``label``; only those documents are learnt
    from. The quantile cut falls on a score of ``cut``. Without both kinds of
    labels every score is 0.5.
    """
    described = cut_lineage(describe(docs))
    known = labels.where("label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    labelled = cut_lineage(described.join(known, "doc_id").select("doc_id", "label", "features"))
    weights = fit_preferences(labelled)
    if not weights:
        return described.drop("features").withColumns({"score": F.lit(0.5), "predicted": F.lit(int(cut <= 0.5))})
    raw = linear(F.col("features"), weights)
    share = labelled.agg(F.avg(1 - F.col("label"))).first()[0]
    least = labelled.agg(F.percentile_approx(raw, share, 100_000)).first()[0]
    odds = raw - least + math.log(cut / (1 - cut))
    scored = described.withColumn("score", 1 / (1 + F.exp(-F.greatest(F.lit(-50.0), F.least(F.lit(50.0), odds)))))
    return scored.drop("features").withColumn("predicted", (F.col("score") >= cut).cast("int"))
