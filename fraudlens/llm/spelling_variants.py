"""Group the spelling variants of a corpus: rare words one edit away from a much more frequent one.

Of two words one edit apart, either the beginning or the ending is the same for
about half the length of the shorter one. So words meet in partitions by a common
beginning, and once more, reversed, by a common ending. Each partition stands for
the state that an acceptor of all words reaches by those letters; a task builds the
acceptor from there on and lists the pairs that its composition with a one-edit
transducer accepts. Partition keys grow with the words' length, so no partition
holds more words than their remaining letters allow.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.acceptor import Acceptor
from fraudlens.llm.text import batches, lower_bytes
from fraudlens.session import cut_lineage

LETTERS = re.compile("[a-zÀ-ÿ]+")
PAIRS = "word string, n bigint, near string, near_n bigint"


def word_counts(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word`` and ``n`` of every run of Latin letters, A-Z in lower case, with enough code points and occurrences."""

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts = batch.column("text").to_pylist()
            for first, last in batches(texts, 16_000_000):
                found: Counter[str] = Counter()
                for text in texts[first:last]:
                    found.update(LETTERS.findall(lower_bytes(text).decode()))
                held = [w for w in found if len(w) >= shortest]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held, pa.string()), pa.array([found[w] for w in held], pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def near_words(words: DataFrame) -> DataFrame:
    """Every ``word`` with each ``near`` one that differs by one code point inserted, deleted or replaced, and both counts.

    ``words`` has distinct ``word`` and ``n``. A partition is for pairs whose
    shorter word has ``least`` code points: it has words of that length and of one
    more.
    """
    length = F.char_length("word")
    begin = F.floor((F.col("least") - 1) / 2).cast("int")
    sides = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("least")).where("least > 0")
    forward = sides.select(F.lit(0).alias("side"), "least", F.substring("word", F.lit(1), begin).alias("start"), "word", "n")
    turned = F.reverse("word")
    backward = sides.select(F.lit(1).alias("side"), "least", F.substring(turned, F.lit(1), F.col("least") - begin).alias("start"),
                            turned.alias("word"), "n")
    keys = ["side", "least", "start"]
    met = forward.unionByName(backward).repartition(*keys).sortWithinPartitions(*keys, "word")

    def rows(source: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in source:
            yield from zip(*(batch.column(c).to_pylist() for c in (*keys, "word", "n")), strict=True)

    def pairs(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for (side, least, _), group in groupby(rows(source), itemgetter(0, 1, 2)):
            group = [(word, n) for *_, word, n in group]
            if len(group) > 1:
                begin = (least - 1) // 2
                for i, j in Acceptor([word for word, _ in group]).one_edit_pairs():
                    (a, n), (b, m) = group[i], group[j]
                    if least not in (len(a), len(b)):
                        continue  # both longer: another partition has them
                    if side:
                        a, b = a[::-1], b[::-1]
                        if a[:begin] == b[:begin]:
                            continue  # found by their beginning
                    out += [(a, n, b, m), (b, m, a, n)]
            if len(out) > 50_000:
                yield emitted(out)
                out = []
        yield emitted(out)

    def emitted(out: list[tuple]) -> pa.RecordBatch:
        columns = zip(*out, strict=True) if out else [()] * 4
        kinds = [pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          ["word", "n", "near", "near_n"])

    return met.mapInArrow(pairs, PAIRS)


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends. Each round halves the way left."""
    state = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = state.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        joined = state.join(further, F.col("root") == F.col("_word"), "left")
        state = cut_lineage(joined.select("word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")))
        if state.where("moved").isEmpty():
            return state.drop("moved")
        state = state.drop("moved")


def group_variants(docs: DataFrame, shortest: int = 5, least: int = 3, ratio: float = 2) -> DataFrame:
    """The words of a corpus with their usual ``form`` and the ``root`` of all their variants.

    ``form`` is the most frequent word one edit away (of equals the first in code
    point order) if it occurs ``ratio`` times as often or more, else null;
    ``form_n`` is its count and ``n_near`` the number of words one edit away.
    Null texts have no words; repeated rows count each time.
    """
    words = cut_lineage(word_counts(docs, shortest, least))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.order") >= F.lit(ratio) * F.col("n")
    found = cut_lineage(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.order")).alias("form_n")))
    roots = last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
