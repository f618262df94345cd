"""Remove passages that occur earlier in the corpus, down to runs of a fixed number of words.

A window is a run of ``length`` words of one document. Almost all windows of a
corpus occur once, so a count-min sketch sorts them out first: every pack of
documents sketches its own windows, the sketches are added up in ranges of cells,
and each pack learns which of its cells were counted twice or more. Sketches only
overestimate, so no repeated window is missed. The windows left are then grouped
exactly by their hashes to find where each occurs first.

The sketch grows with the corpus and is spread over the cluster by ranges of cells.
A pack sends a cell at most twice and a hash at most once, so a passage found in
every document costs a task no more than one row a pack.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.text import batches, mix, word_hashes
from fraudlens.session import cut_lineage

DEPTH = 2
CELLS_PER_WINDOW = 4
BLOCK = 1 << 16
LAST_ID = 2**63 - 1  # stands for a missing id: such documents come last
_MULTIPLIERS = np.array([0xD1342543DE82EF95, 0xAF251AF3B0F025B5], np.uint64)


def pack_documents(docs: DataFrame, length: int, chars: int = 2_000_000) -> DataFrame:
    """Store documents in packs of about ``chars`` characters, each in order of ids, with the number of their windows."""

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            for first, last in batches(texts, chars):
                order = sorted(range(first, last), key=lambda i: LAST_ID if ids[i] is None else ids[i])
                held = [(texts[i] or "").encode() for i in order]
                windows = sum(max(0, len(t.split()) - length + 1) for t in held)
                yield pa.RecordBatch.from_arrays([
                    pa.array([[ids[i] for i in order]], pa.list_(pa.int64())), pa.array([[len(t) for t in held]], pa.list_(pa.int64())),
                    pa.array([zstandard.compress(b"".join(held))]), pa.array([windows], pa.int64())], ["ids", "sizes", "texts", "windows"])

    packs = docs.select("doc_id", "text").mapInArrow(
        run, "ids array<bigint>, sizes array<bigint>, texts binary, windows bigint")
    return cut_lineage(packs.withColumn("pack", F.monotonically_increasing_id()))


def unpacked(sizes: list[int], texts: bytes) -> list[bytes]:
    joined, ends = zstandard.decompress(texts), np.cumsum(sizes).tolist()
    return [joined[end - size:end] for size, end in zip(sizes, ends, strict=True)]


def window_hashes(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of every window: two hashes and the place of its first word; and the number of words of each text."""
    words, sizes = word_hashes(texts)
    sums = []
    for base in _MULTIPLIERS[:, None]:
        # A window's hash is a polynomial of its words' hashes, put together from runs of 1, 2, 4 ... words.
        total, done, run, width, power = np.zeros(len(words), np.uint64), 0, words, 1, base
        while True:
            if length & width:
                total[:len(words) - done] += run[done:] * base ** np.uint64(done)
                done += width
            if done == length:
                break
            longer = run.copy()
            longer[:max(0, len(run) - width)] += run[width:] * power
            run, width, power = longer, 2 * width, power * power
        sums.append(mix(total))
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(words))
    starts = np.flatnonzero(left >= length)
    return sums[0][starts], sums[1][starts], starts, sizes


class Sketch:
    """Layout of a count-min sketch for some number of windows, cut into shards of whole blocks of cells."""

    def __init__(self, windows: int):
        self.width = CELLS_PER_WINDOW * max(windows, 1)
        # More windows make both more and larger shards, so that packs and shards exchange few rows.
        shards = max(1, round((windows / 50_000) ** 0.5), windows >> 24)
        self.blocks = -(-self.width // (BLOCK * shards))
        self.shards = -(-self.width // (BLOCK * self.blocks))

    def cells(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Cells of windows in each of the sketch's rows."""
        for row in range(DEPTH):
            yield row, mix(hashes + np.uint64(row)) % np.uint64(self.width)

    def parts(self, cells: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Ascending cells cut by shard, numbered within it."""
        size = BLOCK * self.blocks
        cuts = np.searchsorted(cells, np.arange(self.shards + 1, dtype=np.uint64) * np.uint64(size))
        for shard in np.flatnonzero(np.diff(cuts)).tolist():
            yield shard, (cells[cuts[shard]:cuts[shard + 1]] - np.uint64(shard * size)).astype(np.int64)

    def coded(self, cells: np.ndarray) -> tuple[bytes, bytes]:
        """Ascending cells of a shard as two bytes each and the number in each block."""
        return np.bincount(cells // BLOCK, minlength=self.blocks).astype("<u4").tobytes(), (cells % BLOCK).astype("<u2").tobytes()

    def decoded(self, blocks: bytes, low: bytes) -> np.ndarray:
        return np.repeat(np.arange(self.blocks) * BLOCK, np.frombuffer(blocks, "<u4")) + np.frombuffer(low, "<u2")


def at_most_twice(values: np.ndarray) -> np.ndarray:
    """Ascending values without third and further repeats."""
    return values[np.concatenate(([True] * min(2, len(values)), values[2:] != values[:-2]))]


def _answers(shards: DataFrame, answer) -> DataFrame:
    """Bits that ``answer`` gives for the rows of each shard, gathered by pack."""

    def run(table: pa.Table) -> pa.Table:
        bits = [np.packbits(b).tobytes() for b in answer(table)]
        return pa.table([table["pack"], table["part"], pa.array(bits, pa.binary())], ["pack", "part", "bits"])

    answered = shards.groupBy("part").applyInArrow(run, "pack bigint, part bigint, bits binary")
    return answered.groupBy("pack").agg(F.collect_list(F.struct("part", "bits")).alias("answers"))


def _bits(answers: list[dict] | None) -> dict[int, np.ndarray]:
    return {a["part"]: np.unpackbits(np.frombuffer(a["bits"], np.uint8)).astype(bool) for a in answers or []}


def estimated_repeats(packs: DataFrame, sketch: Sketch, length: int) -> DataFrame:
    """For each pack the cells, by part of the sketch, that were counted twice or more in all packs together."""

    def count(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for pack in batch.to_pylist():
                hashes = window_hashes(unpacked(pack["sizes"], pack["texts"]), length)[0]
                rows = [(row * sketch.shards + shard, *sketch.coded(cells)) for row, all_cells in sketch.cells(hashes)
                        for shard, cells in sketch.parts(at_most_twice(np.sort(all_cells)))]
                part, blocks, low = zip(*rows, strict=True) if rows else ([], [], [])
                yield pa.RecordBatch.from_arrays([
                    pa.array([pack["pack"]] * len(rows), pa.int64()), pa.array(part, pa.int64()),
                    pa.array(blocks, pa.binary()), pa.array(low, pa.binary())], ["pack", "part", "blocks", "low"])

    def merge(table: pa.Table) -> Iterator[np.ndarray]:
        counts = np.zeros(BLOCK * sketch.blocks, np.uint32)
        held = list(zip(table["blocks"].to_pylist(), table["low"].to_pylist(), strict=True))
        for blocks, low in held:
            np.add.at(counts, sketch.decoded(blocks, low), np.uint32(1))
        return (counts[sketch.decoded(blocks, low)] > 1 for blocks, low in held)

    return _answers(packs.mapInArrow(count, "pack bigint, part bigint, blocks binary, low binary"), merge)


def candidates(pack: dict, sketch: Sketch, length: int):
    """Windows of a pack that the sketch counted twice or more.

    Gives both hashes, the places of their first words, the number of words of
    each text, and the order that sorts them by hash and place, with a mark where
    a new hash begins in it.
    """
    texts = unpacked(pack["sizes"], pack["texts"])
    hashes, more, starts, sizes = window_hashes(texts, length)
    repeated, answers = np.ones(len(hashes), bool), _bits(pack["answers"])
    for row, all_cells in sketch.cells(hashes):
        order = np.argsort(all_cells)
        found = np.zeros(len(hashes), bool)
        ascending, at = all_cells[order], 0
        for shard, cells in sketch.parts(ascending):
            sent = at_most_twice(cells)
            found[at:at + len(cells)] = answers[row * sketch.shards + shard][np.searchsorted(sent, cells)]
            at += len(cells)
        repeated[order] &= found
    hashes, more, starts = hashes[repeated], more[repeated] >> np.uint64(32), starts[repeated]
    order = np.lexsort((more, hashes))  # stable: equal windows stay in order of place
    new = np.concatenate(([True] * min(1, len(order)), (np.diff(hashes[order]) != 0) | (np.diff(more[order]) != 0)))
    return texts, hashes, more, starts, sizes, order, new


def first_occurrences(packs: DataFrame, sketch: Sketch, length: int, shards: int) -> DataFrame:
    """For each pack, which of its distinct candidate windows, in order of their hashes, occur earlier in another pack."""

    def send(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for pack in batch.to_pylist():
                _, hashes, more, starts, sizes, order, new = candidates(pack, sketch, length)
                first = order[new]
                ids = np.array([LAST_ID if i is None else i for i in pack["ids"]], np.int64)
                owner = ids[np.searchsorted(np.cumsum(sizes), starts[first], side="right")]
                part = (hashes[first] >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
                cuts = np.searchsorted(part, np.arange(shards + 1))
                held = np.flatnonzero(np.diff(cuts)).tolist()
                column = lambda values: pa.array([values[cuts[k]:cuts[k + 1]].tobytes() for k in held], pa.binary())
                yield pa.RecordBatch.from_arrays([
                    pa.array([pack["pack"]] * len(held), pa.int64()), pa.array(held, pa.int64()), column(hashes[first]),
                    column(more[first].astype("<u4")), column(owner)], ["pack", "part", "hashes", "more", "owner"])

    def group(table: pa.Table) -> Iterator[np.ndarray]:
        joined = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        hashes, more, owner = joined("hashes", "<u8"), joined("more", "<u4"), joined("owner", "<i8")
        sizes = np.array([len(h) // 8 for h in table["hashes"].to_pylist()])
        pack = np.repeat(table["pack"].to_numpy(), sizes)
        order = np.lexsort((pack, owner, more, hashes))
        again = (np.diff(hashes[order]) == 0) & (np.diff(more[order]) == 0)
        earlier = np.zeros(len(hashes), bool)
        earlier[order[1:][again]] = True
        return iter(np.split(earlier, np.cumsum(sizes)[:-1]))

    return _answers(packs.mapInArrow(send, "pack bigint, part bigint, hashes binary, more binary, owner binary"), group)


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Mark the words that windows beginning at ``starts`` cover."""
    steps = np.zeros(total + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    return np.cumsum(steps[:-1]) > 0


def remove_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left joined by single spaces, of every document.

    A word goes if a window that covers it occurs earlier: in a document with a
    smaller id, or further up in the same one. Windows are judged on the texts as
    they came. Documents without an id come last and of rows with equal ids one
    counts as the earlier. Null texts have no words.
    """
    packs = pack_documents(docs, length)
    windows = packs.agg(F.sum("windows")).first()[0] or 0
    sketch = Sketch(windows)
    estimated = packs.join(cut_lineage(estimated_repeats(packs, sketch, length)), "pack", "left")
    found = first_occurrences(estimated, sketch, length, sketch.shards)
    joined = estimated.join(found.withColumnRenamed("answers", "earlier"), "pack", "left")

    def clean(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for pack in batch.to_pylist():
                texts, hashes, _, starts, sizes, order, new = candidates(pack, sketch, length)
                first, answers = order[new], _bits(pack["earlier"])
                part = (hashes[first] >> np.uint64(32)) * np.uint64(sketch.shards) >> np.uint64(32)
                number = np.bincount(part.astype(np.int64), minlength=sketch.shards)
                seen = [answers[k][:number[k]] for k in np.flatnonzero(number).tolist()]
                repeated = np.ones(len(hashes), bool)
                repeated[first] = np.concatenate(seen) if seen else False
                gone = covered(starts[repeated], length, int(sizes.sum()))
                kept, at = [], 0
                for text, size in zip(texts, sizes.tolist(), strict=True):
                    words, left = text.split(), ~gone[at:at + size]
                    kept.append(b" ".join(words if left.all() else [words[i] for i in np.flatnonzero(left).tolist()]).decode())
                    at += size
                ends = np.concatenate(([0], np.cumsum(gone)))[np.concatenate(([0], np.cumsum(sizes)))]
                yield pa.RecordBatch.from_arrays([
                    pa.array(pack["ids"], pa.int64()), pa.array(sizes, pa.int64()), pa.array(np.diff(ends), pa.int64()),
                    pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return joined.mapInArrow(clean, "doc_id bigint, n_words bigint, n_removed bigint, kept string")
