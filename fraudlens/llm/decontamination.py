"""Find benchmark passages in documents, with some words replaced or not.

Spaced seeds: each mask covers nine to eleven neighbouring words and ignores fixed
places among them. Of every stretch of 13 to 25 words some mask is unharmed wherever
a fifth of the words is replaced, and a longer stretch has such a one within it.
Hashes of all masked windows of the benchmark are joined with those of every
document; around each hit the passage is laid over the document word by word, and
counts if a stretch of at least ``min_words`` agrees in ``min_equal`` of its words.
Items of fewer than 13 words are cut into one piece more than words may be replaced, so
one piece is always whole; such pieces are looked for in the same way. The benchmark goes to the tasks in blocks of bounded size; documents are never
shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.text import batches, lower_bytes, mix, word_hashes

MASKS = ("110100111", "111001011", "101110110", "1011110001", "10000011111")
BLOCK_ITEMS = 20_000
# Shorter items are phrases that any text may hold.
LEAST_WORDS = 5


def pieces(size: int, min_equal: float) -> list[tuple[int, int]]:
    """Begin and length of the pieces of a short item, one of which survives all replacements that the rule allows."""
    cuts = np.linspace(0, size, int(size * (1 - min_equal) + 1e-9) + 2).astype(int).tolist()
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the mask's kept words for every window start."""
    n = max(0, len(words) - len(mask) + 1)
    total = np.full(n, len(mask) + int(mask, 2), np.uint64)
    for place in (i for i, kept in enumerate(mask) if kept == "1"):
        total = mix(total ^ words[place:place + n])
    return total


def best_stretch(equal: np.ndarray, min_equal: float) -> int:
    """Length of the longest stretch of which at least ``min_equal`` is true."""
    score = np.concatenate(([0.0], np.cumsum(equal - (min_equal - 1e-9))))
    lowest = np.minimum.accumulate(score)
    # For each end, the first start from which the score doesn't fall.
    starts = np.searchsorted(-lowest, -score, side="left")
    return int((np.arange(len(score)) - starts).max())


class Passages:
    """Seeds and words of a block of benchmark items."""

    def __init__(self, ids: list[int], texts: list[str | None], min_words: int, min_equal: float):
        self.ids, self.min_words, self.min_equal = np.array(ids, np.int64), min_words, min_equal
        self.words, sizes = word_hashes([lower_bytes(t) for t in texts])
        self.first = np.concatenate(([0], np.cumsum(sizes)))
        self.owner = np.repeat(np.arange(len(ids)), sizes)
        self.tables: list[tuple[str, np.ndarray, np.ndarray]] = []
        for mask in MASKS:
            hashes = seeds(self.words, mask)
            own = np.flatnonzero(self.owner[:len(hashes)] == self.owner[len(mask) - 1:]) if len(hashes) else np.zeros(0, int)
            order = own[np.argsort(hashes[own], kind="stable")]
            self.tables.append((mask, hashes[order], order))
        short: dict[int, list[int]] = {}
        for first, size in zip(self.first.tolist(), sizes.tolist(), strict=False):
            for at, length in pieces(size, min_equal) if LEAST_WORDS <= size < min_words else ():
                short.setdefault(length, []).append(first + at)
        for length, places in short.items():
            hashes = seeds(self.words, "1" * length)[places]
            order = np.argsort(hashes, kind="stable")
            self.tables.append(("1" * length, hashes[order], np.array(places)[order]))

    def found(self, words: np.ndarray, doc_first: np.ndarray) -> list[tuple[int, int]]:
        """(document, item) pairs among documents whose words stand one after the other."""
        hits = []
        for mask, hashes, places in self.tables:
            own = seeds(words, mask)
            low, high = np.searchsorted(hashes, own), np.searchsorted(hashes, own, side="right")
            at = np.flatnonzero(high > low)
            times = high[at] - low[at]
            inside = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            place = places[np.repeat(low[at], times) + inside]
            at = np.repeat(at, times)
            doc = np.searchsorted(doc_first, at, side="right") - 1
            item = self.owner[place]
            hits.append(np.stack((doc, item, at - doc_first[doc] - (place - self.first[item])), 1))
        out = {}
        for doc, item, shift in np.unique(np.concatenate(hits), axis=0).tolist():
            if (doc, item) in out:
                continue
            text = words[doc_first[doc]:doc_first[doc + 1]]
            passage = self.words[self.first[item]:self.first[item + 1]]
            begin, end = max(0, -shift), min(len(passage), len(text) - shift)
            equal = passage[begin:end] == text[begin + shift:end + shift]
            if end > begin and best_stretch(equal, self.min_equal) >= min(self.min_words, len(passage)):
                out[doc, item] = None
        return list(out)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, min_equal: float = 0.8) -> DataFrame:
    """``doc_id``, ``contaminated`` and ``items`` (ids of the benchmark passages found) of every document.

    Case of A-Z doesn't count. Null texts have no overlap; repeated rows of a
    document give repeated rows. Benchmark items of fewer than ``LEAST_WORDS``
    words are phrases that any text may hold and are not looked for.
    """
    found = _found(docs, benchmark, min_words, min_equal)
    return found.select("doc_id", (F.size("items") > 0).alias("contaminated"), "items")


def _found(docs: DataFrame, benchmark: DataFrame, min_words: int = 13, min_equal: float = 0.8) -> DataFrame:
    """``doc_id``, ``row`` (a hash of the text) and ``items`` of every document."""
    benchmark = benchmark.select("item_id", "text").where("item_id is not null")
    blocks = max(1, math.ceil(benchmark.count() / BLOCK_ITEMS))

    def one(block: int) -> DataFrame:
        rows = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").collect()
        passages = docs.sparkSession.sparkContext.broadcast(
            Passages([r.item_id for r in rows], [r.text for r in rows], min_words, min_equal))

        def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in source:
                texts = batch.column("text").to_pylist()
                items = [[] for _ in texts]
                for first, last in batches(texts):
                    words, sizes = word_hashes([lower_bytes(t) for t in texts[first:last]])
                    starts = np.concatenate(([0], np.cumsum(sizes)))
                    for doc, item in passages.value.found(words, starts):
                        items[first + doc].append(int(passages.value.ids[item]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("row"), pa.array(map(sorted, items), pa.list_(pa.int64()))],
                    ["doc_id", "row", "items"])

        keyed = docs.select("doc_id", F.xxhash64("text").alias("row"), "text")
        return keyed.mapInArrow(run, "doc_id bigint, row bigint, items array<bigint>")

    found = [one(b) for b in range(blocks)]
    if blocks > 1:
        every = reduce(DataFrame.unionByName, found[1:], found[0])
        hits = every.where(F.size("items") > 0).groupBy("row").agg(F.sort_array(F.flatten(F.collect_set("items"))).alias("_items"))
        found = [found[0].drop("items").join(hits, "row", "left").withColumn("items", F.coalesce("_items", F.array()))]
    return found[0]


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without any benchmark passage; their columns stay as they are.

    Each row is judged by its own text, whatever other rows have its id or none.
    """
    gone = _found(docs, benchmark).where(F.size("items") > 0).select(F.col("row").alias("_gone")).distinct()
    return docs.join(gone, F.xxhash64(docs["text"]) == gone["_gone"], "left_anti")
