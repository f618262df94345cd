"""Toxicity by compression distance: which of two dictionaries shortens a text more.

One zstandard dictionary is trained on ordinary text; the other one holds the same
text and, before it, a dictionary trained on what is typical of toxic text. Short
windows of a document are compressed with both. Only where toxic wording turns up
do the lengths differ, in a toxic text at several places. Thresholds on those
differences are calibrated by a logistic regression on the labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.preference_quality import linear
from fraudlens.llm.text import lower_bytes
from fraudlens.session import cut_lineage

LEVEL = 3
WINDOW, STEP = 6, 6


def _chunks(texts: list[bytes], size: int) -> list[bytes]:
    return [t[i:i + size] for t in texts for i in range(0, len(t), size)]


def _trained(texts: list[bytes], size: int, chunk: int) -> bytes:
    """A zstandard dictionary trained on pieces of the texts; too few of them serve as they are."""
    pieces = _chunks(texts, chunk)
    try:
        return zstandard.train_dictionary(size, pieces, d=6, k=32).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[:size]


def train_dictionaries(toxic: list[str], ordinary: list[str], size: int = 32_768, extra: int = 4_096,
                       least: float = 8.0) -> tuple[bytes, bytes]:
    """Dictionaries of ordinary and of toxic text.

    What is typical of toxic text are its words that occur in a larger share of
    toxic than of ordinary texts, by at least ``least`` standard errors.
    """
    bad, good = ([lower_bytes(t) for t in texts] for texts in (toxic, ordinary))
    in_bad, in_good = (Counter(w for t in texts for w in set(t.split())) for texts in (bad, good))
    n, m = len(bad), len(good)

    def typical(word: bytes) -> bool:
        a, b = in_bad[word], in_good[word]
        return a >= 5 and (a / n - (b + 0.5) / m) >= least * math.sqrt((a + b + 1) / (n + m) * (1 / n + 1 / m))

    marked = {w for w in in_bad if typical(w)}
    wording = [b" " + b" ".join(w for w in t.split() if w in marked) + b" " for t in bad]
    base = _trained(good, size, 400)
    return base, base + _trained([w for w in wording if len(w) > 2], extra, 100)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False,
                                    write_dict_id=False)


def differences(text: str | None, ordinary: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor) -> np.ndarray:
    """Bytes that the toxic dictionary saves over the ordinary one, for every window of the whole text."""
    words = lower_bytes(text).split()
    windows = [b" " + b" ".join(words[i:i + WINDOW]) + b" " for i in range(0, max(1, len(words) - WINDOW + STEP), STEP)]
    a, b = ordinary.compress, toxic.compress
    return np.array([len(a(w)) - len(b(w)) for w in windows], np.float64)


def summary(saved: np.ndarray) -> list[float]:
    """How strong and how frequent the differences of a text are."""
    top = np.sort(saved)[::-1]
    counts = [float((saved >= k).sum()) for k in (2, 3, 4, 6)]
    return [top[0], top[:3].mean(), saved.mean(), *[math.log1p(c) for c in counts],
            *[c / len(saved) for c in counts], math.log(len(saved)), float((saved < 0).mean())]


def score_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = 2_000, ordinary_rows: int = 4_000) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 up) in place of ``text``.

    ``labels`` has ``doc_id`` and ``label`` (1 toxic). The dictionaries come
    from at most ``toxic_rows`` and ``ordinary_rows`` labelled texts, chosen by a
    hash of their ids; the calibration uses all labelled documents. Null texts
    count as empty. Without both kinds of labels every score is 0.
    """
    known = labels.where("label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    names = [c for c in docs.columns if c != "text"]
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id")).limit(n)
              for k, n in ((1, toxic_rows), (0, ordinary_rows))]
    sample = docs.select("doc_id", "text").where("text is not null").join(
        chosen[0].unionByName(chosen[1]), "doc_id").select("label", "text").toArrow().to_pydict()
    toxic, ordinary = ([t for t, k in zip(sample["text"], sample["label"], strict=True) if k == kind] for kind in (1, 0))
    if not toxic or not ordinary:
        return docs.select(*names).withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    dictionaries = docs.sparkSession.sparkContext.broadcast(train_dictionaries(toxic, ordinary))
    del sample, toxic, ordinary
    schema = docs.select(*names, F.array().cast("array<double>").alias("features")).schema

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = [_compressor(d) for d in dictionaries.value]
        for batch in source:
            found = [summary(differences(t.as_py(), *pair)) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], pa.array(found, pa.list_(pa.float64()))], [*names, "features"])

    described = cut_lineage(docs.select(*names, "text").mapInArrow(run, schema))
    seen = cut_lineage(described.join(known, "doc_id").select(
        F.col("label").cast("double").alias("label"), array_to_vector("features").alias("x")))
    model = LogisticRegression(featuresCol="x", labelCol="label", regParam=1e-4, maxIter=100).fit(seen)
    odds = linear(F.col("features"), model.coefficients.toArray().tolist(), model.intercept)
    scored = described.withColumn("score", 1 / (1 + F.exp(-F.greatest(F.lit(-50.0), F.least(F.lit(50.0), odds)))))
    return scored.drop("features").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
