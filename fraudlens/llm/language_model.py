"""Train a smoothed n-gram model on a corpus and score every document with it.

Counts come from all training text: each task adds up its own n-grams and Spark
sums them. Every n-gram seen ``least`` times is kept, so the model grows with the
corpus. Longer n-grams are only counted where all their parts were kept, as no
other can be frequent enough. Tasks work out each level in ranges of contexts and
write them to the shared folder, where the tasks that score texts map them. So no
process holds a level in memory, and none passes through the driver. Words too rare
for level one are looked up in the stored counts by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm import elias_fano
from fraudlens.llm.ngram_trie import Level, Trie, joined, parted, store
from fraudlens.llm.text import batches, lower_bytes, word_hashes
from fraudlens.session import cut_lineage, staged_dir

# Hash that stands for the end of a text; no word has it but by chance.
END = np.uint64(0x5EED0FE17DABCDEF)
DISCOUNT = 0.75


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text's words and one end, and the position of each within its text."""
    words, sizes = word_hashes([lower_bytes(t) for t in texts])
    ends = np.cumsum(sizes)
    hashes = np.insert(words, ends, END)
    sizes = sizes + 1
    position = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return hashes, position


def _summed(keys: DataFrame) -> DataFrame:
    return keys.groupBy("key").agg(F.sum("n").alias("n"))


def word_counts(docs: DataFrame) -> DataFrame:
    """``key`` (hash of the token) and ``n`` of every distinct token of the texts."""

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts = batch.column("text").to_pylist()
            for first, last in batches(texts):
                keys, n = np.unique(tokens(texts[first:last])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n.astype(np.int32))], ["key", "n"])

    return _summed(docs.select("text").mapInArrow(run, "key bigint, n int"))


def gram_counts(docs: DataFrame, load) -> DataFrame:
    """Counts of the n-grams one word longer than the trie's, by ``key``: place of the context and word."""

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = load()
        for batch in source:
            texts = batch.column("text").to_pylist()
            for first, last in batches(texts):
                hashes, position = tokens(texts[first:last])
                places = trie.places(trie.words(hashes), position)[-1], trie.words(hashes)
                before = np.where(position >= trie.order, np.concatenate(([-1], places[0][:-1])), -1)
                held = (before >= 0) & (places[0] >= 0)
                keys, n = np.unique(joined(before[held], places[1][held]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n.astype(np.int32))], ["key", "n"])

    return _summed(docs.select("text").mapInArrow(run, "key bigint, n int"))


class LanguageModel:
    """Totals and files of a trained model; ``trie()`` opens it in a task."""

    def __init__(self, total: int, distinct: int, folder: str):
        self.levels: list[Level] = []
        self.total, self.distinct, self.folder = total, distinct, folder

    def trie(self) -> Trie:
        return Trie(self.levels, self.total, self.distinct)


def _add_level(model: LanguageModel, table: DataFrame, build: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]) -> None:
    """Add a level from ``order``, ``key`` and ``n``: each range of ``order`` becomes a shard that its task builds and writes.

    Of a task that runs twice, only the file of the attempt that Spark accepts is
    used. The driver gets one short row a shard.
    """
    folder = model.folder

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[batch.column(c).to_numpy() for c in ("order", "key", "n")] for batch in source if batch.num_rows]
        if held:
            order, keys, n = map(np.concatenate, zip(*held, strict=True))
            stored = store(folder, build(keys, n))
            yield pa.RecordBatch.from_arrays([pa.array([int(order[0])]), pa.array([len(keys)]), pa.array([stored])],
                                             ["first", "size", "stored"])

    shards = table.select("order", "key", "n").repartitionByRange("order").sortWithinPartitions("key")
    model.levels.append(Level(sorted(map(tuple, shards.mapInArrow(run, "first bigint, size bigint, stored string").collect()))))


def _successors(model: LanguageModel, last: bool) -> Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]]:
    """Builds a shard of n-grams one word longer than the model's from their keys and counts."""
    level = len(model.levels)

    def build(keys: np.ndarray, n: np.ndarray) -> dict[str, np.ndarray]:
        trie, (context, word) = model.trie(), parted(keys)
        first = int(context[0])
        begins = np.searchsorted(context, np.arange(first, int(context[-1]) + 2))
        contexts, which = np.unique(context, return_inverse=True)
        seen = trie.levels[level - 1].value("counts", contexts)
        rest = np.log10(np.clip(1 - np.bincount(which, n - DISCOUNT) / seen, 1e-10, 1))
        backoff = np.zeros(len(begins) - 1, "<f2")
        backoff[contexts - first] = rest
        shorter = trie.probs(level - 1, trie.shorter(level, context, word))
        mixed = np.log10((n - DISCOUNT) / seen[which] + 10.0 ** (rest[which] + shorter))
        out = elias_fano.encode(begins) | {"words": word.astype("<u4"), "probs": mixed.astype("<f2"), "backoff": backoff}
        return out if last else out | {"counts": n.astype("<i8" if n.max() >> 32 else "<u4")}

    return build


def train(docs: DataFrame, order: int = 3, least: int = 2) -> tuple[LanguageModel, DataFrame]:
    """A model of all texts of ``docs``, and the table of all word counts (``key``, ``n``).

    Probabilities are discounted counts, with what is left over spread by the
    model of the next shorter n-grams.
    """
    counts = cut_lineage(word_counts(docs))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    model = LanguageModel(total, distinct, staged_dir(docs.sparkSession))
    _add_level(model, counts.where(F.col("n") >= least).withColumn("order", F.col("key")),
               lambda keys, n: {"hashes": keys, "counts": n.astype("<i8" if n.max() >> 32 else "<u4")})
    for level in range(1, order):
        grams = gram_counts(docs, model.trie).where(F.col("n") >= least)
        _add_level(model, grams.withColumn("order", F.shiftrightunsigned("key", 32)), _successors(model, level == order - 1))
    return model, counts


def score(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to ``doc_id`` and the other columns but ``text``.

    ``base_score`` is the log10 probability by single words alone, from exact
    counts. Null texts count as empty: one end token. Repeated rows stay.
    """
    names = [c for c in docs.columns if c != "text"]
    fields = docs.select(*names, F.lit(0).cast("bigint").alias("_tokens"), F.lit(0).cast("bigint").alias("_known"),
                         F.lit(0.0).alias("_base"), F.lit(0.0).alias("_score"),
                         F.array().cast("array<bigint>").alias("_rare"))

    columns = fields.columns

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = model.trie()
        for batch in source:
            texts = batch.column("text").to_pylist()
            for first, last in batches(texts):
                hashes, position = tokens(texts[first:last])
                starts = np.flatnonzero(position == 0)
                words = trie.words(hashes)
                single = np.zeros(len(words))
                single[words >= 0] = trie.probs(0, words[words >= 0])
                scores = trie.scores(trie.places(words, position), position, single)
                rare = words < 0
                ends = np.concatenate(([0], np.cumsum(np.add.reduceat(rare, starts, dtype=np.int64))))
                yield pa.RecordBatch.from_arrays([
                    *[batch.column(c).slice(first, last - first) for c in names],
                    pa.array(np.diff(np.append(starts, len(hashes)))), pa.array(np.add.reduceat(~rare, starts, dtype=np.int64)),
                    pa.array(np.add.reduceat(single, starts)), pa.array(np.add.reduceat(scores, starts)),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(hashes[rare].view(np.int64))),
                ], columns)

    scored = docs.select(*names, "text").mapInArrow(run, fields.schema)
    scored = cut_lineage(scored.withColumn("_row", F.monotonically_increasing_id()))
    rare = scored.select("_row", F.explode("_rare").alias("_key"))
    n = F.coalesce("n", F.lit(0))
    smoothed = F.log10((n + 0.1) / F.lit(model.total + 0.1 * (model.distinct + 1)))
    rare = rare.join(counts, F.col("_key") == F.col("key"), "left").groupBy("_row").agg(
        F.sum(smoothed).alias("_more"), F.count("n").alias("_found"))
    more = F.coalesce("_more", F.lit(0.0))
    return scored.join(rare, "_row", "left").select(
        *names, F.col("_tokens").alias("n_tokens"), (F.col("_known") + F.coalesce("_found", F.lit(0))).alias("n_known"),
        (F.col("_base") + more).alias("base_score"), (F.col("_score") + more).alias("score"))
