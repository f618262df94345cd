"""Near-duplicate documents by 64-bit fingerprints that differ in few bits.

Fingerprints are SimHashes of word shingles. Distinct ones within ``distance``
bits are found by a generalised pigeonhole rule: the 64 bits are cut into parts,
bits that tend to agree together, and each part gets an own threshold. If the
thresholds plus one sum to ``distance + 1``, two fingerprints within the distance
must agree in some part up to its threshold. Dynamic programming picks the
thresholds with the fewest expected probes and candidates. Only fingerprints that
meet in a part are compared, and of a dense group only a spanning tree of links is
kept, so links grow with the fingerprints and not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.components import connected_components
from fraudlens.llm.text import lower_bytes
from fraudlens.session import cut_lineage

SEED = 42
SAMPLE = 2_000
_ONE = np.uint64(1)


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = lower_bytes(text).split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = max(0, len(words) - shingle)
    spans = zip(starts[:last + 1].tolist(), ends[min(shingle, len(words)) - 1:].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first:first + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, others: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, other bigint columns and ``bits``, the fingerprint as a signed 64-bit integer."""
    names = ["doc_id", *others]

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], pa.array(prints.view(np.int64))], [*names, "bits"])

    return docs.select(*names, "text").mapInArrow(run, ", ".join(f"{c} bigint" for c in [*names, "bits"]))


def part_value(prints: np.ndarray, bits: list[int]) -> np.ndarray:
    """The chosen bits of each fingerprint, next to each other."""
    out = np.zeros(len(prints), np.uint64)
    for place, bit in enumerate(bits):
        out |= ((prints >> np.uint64(bit)) & _ONE) << np.uint64(place)
    return out


def correlated_parts(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the 64 bits into parts of like size, each grown from one bit by the bits most correlated with it."""
    bits = ((sample[:, None] >> np.arange(64, dtype=np.uint64)) & _ONE).astype(float)
    bits -= bits.mean(axis=0)
    scale = np.sqrt((bits**2).sum(axis=0)) + 1e-9
    related = np.abs(bits.T @ bits) / np.outer(scale, scale)
    free, out = list(range(64)), []
    for k in range(parts):
        part = [free.pop(0)]
        for _ in range((64 - k - 1) // parts):
            part.append(free.pop(int(np.argmax(related[np.ix_(part, free)].sum(axis=0)))))
        out.append(part)
    return out


def plan_parts(sample: np.ndarray, total: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts and thresholds (0 to 2; unused parts left out) with the least expected probes and candidates.

    Candidates are estimated from the pairs of a sample, scaled to ``total``
    fingerprints, and are never taken as fewer than even bits would give.
    """
    best = (np.inf, [])
    pairs = total * (total - 1) / 2
    for count in range(2, distance + 2):
        parts = correlated_parts(sample, count)
        costs = []
        for bits in parts:
            values, width = part_value(sample, bits), len(bits)
            differ = np.bitwise_count(values[:, None] ^ values[None, :])[np.triu_indices(len(values), 1)]
            ball = [1, 1 + width, 1 + width + width * (width - 1) / 2]
            probes = [1, 1 + width / 2, 1 + width]
            costs.append([0.0] + [
                20 * total * probes[t] + pairs * max((differ <= t).mean() if len(differ) else 0, ball[t] / 2.0**width)
                for t in range(3)])
        # Least cost of reaching each sum of (threshold + 1) with the parts so far.
        reach = {0: (0.0, [])}
        for cost in costs:
            reach = {s: min(((reach[s - u][0] + cost[u], [*reach[s - u][1], u]) for u in range(4) if s - u in reach))
                     for s in range(distance + 2) if any(s - u in reach for u in range(4))}
        if distance + 1 in reach and reach[distance + 1][0] < best[0]:
            best = (reach[distance + 1][0], [(b, u - 1) for b, u in zip(parts, reach[distance + 1][1], strict=True) if u])
    return best[1]


def probe_keys(prints: np.ndarray, bits: list[int], threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Meeting places of a part: (row of the fingerprint, key). Parts that differ in at most ``threshold`` bits share one.

    For one bit, the value without the bit also goes where the bit is set; for
    two, both sides go to all values one bit away and meet between.
    """
    values, rows = part_value(prints, bits), np.arange(len(prints))
    out = [(rows, values)]
    for place in range(len(bits) if threshold else 0):
        flip = _ONE << np.uint64(place)
        go = rows if threshold == 2 else rows[(values & flip) == 0]
        out.append((go, values[go] ^ flip))
    return np.concatenate([r for r, _ in out]), np.concatenate([k for _, k in out])


def tree_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join all members of a group which the distance joins, one less than the members each."""
    links, left = [], np.arange(len(prints))
    while len(left) > 1:
        edge, left = [left[0]], left[1:]
        while edge and len(left):
            at = edge.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= distance
            links += [(int(at), int(b)) for b in left[near]]
            edge += left[near].tolist()
            left = left[~near]
    return links


def group_links(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked rows among those with equal keys; keys are sorted."""
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]))
    sizes = np.diff(cuts)
    small = np.repeat(sizes <= 16, sizes)
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, min(16, int(sizes.max(initial=1)))):
        at = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
        a.append(at)
        b.append(at + step)
    for k in np.flatnonzero(sizes > 16):
        found = np.array(tree_links(prints[cuts[k]:cuts[k + 1]], distance), np.int64).reshape(-1, 2) + cuts[k]
        a.append(found[:, 0])
        b.append(found[:, 1])
    return np.concatenate(a), np.concatenate(b)


def close_prints(groups: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (``bits``, with an id ``first``) within the distance."""
    total = groups.count()
    if total < 2:
        return groups.select(F.col("first").alias("a"), F.col("first").alias("b"))
    # The plan's sample only decides how much is compared, not what is found.
    near = groups.orderBy(F.xxhash64("bits")).limit(SAMPLE).select("bits").collect()
    plan = plan_parts(np.array([r.bits for r in near], np.int64).view(np.uint64), total, distance)

    def probes(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            bits, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("bits", "first"))
            for k, (part, threshold) in enumerate(plan):
                rows, keys = probe_keys(bits.view(np.uint64), part, threshold)
                keys = (keys * np.uint64(8) + np.uint64(k)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(bits[rows]), pa.array(ids[rows])],
                                                 ["key", "bits", "first"])

    def links(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # rows of a key that may go on in the next batch
        for batch in source:
            rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "bits", "first")])
            rows = rows if held is None else np.concatenate((held, rows), axis=1)
            whole = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            held = rows[:, whole:]
            yield linked(rows[:, :whole])
        if held is not None:
            yield linked(held)

    def linked(rows: np.ndarray) -> pa.RecordBatch:
        a, b = group_links(rows[0], rows[1].view(np.uint64), distance)
        return pa.RecordBatch.from_arrays([pa.array(rows[2][a]), pa.array(rows[2][b])], ["a", "b"])

    met = groups.select("bits", "first").mapInArrow(probes, "key bigint, bits bigint, first bigint")
    met = met.repartition("key").sortWithinPartitions("key")
    return met.mapInArrow(links, "a bigint, b bigint").distinct()


def duplicate_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id``, the smallest doc_id that links reach, of every document.

    Documents link if their fingerprints differ in at most ``distance`` bits.
    Texts without words, null ones included, all have fingerprint 0. Repeated
    rows stay and share a group.
    """
    prints = cut_lineage(fingerprints(docs, shingle))
    groups = cut_lineage(prints.groupBy("bits").agg(F.min("doc_id").alias("first")))
    reached = connected_components(close_prints(groups.where("first is not null"), distance))
    named = groups.join(reached, groups["first"] == reached["a"], "left").select(
        F.col("bits").alias("_bits"), F.coalesce("b", "first").alias("component_id"))
    return prints.join(named, prints["bits"] == named["_bits"], "left").drop("_bits")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group of near duplicates; its columns stay as they are.

    The one with the smallest doc_id stays, and among equal ids the one with the
    smallest hash of its row. A document without an id only stays if its group has
    none with one. Documents of different texts stay apart whatever their ids.
    """
    keyed = docs.select("doc_id", "text", F.struct("*").alias("document"), F.xxhash64(*docs.columns).alias("_key"))
    prints = cut_lineage(fingerprints(keyed, shingle, ("_key",)))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_key")
    groups = cut_lineage(prints.groupBy("bits").agg(F.min(order).alias("least")).withColumn("first", F.col("bits")))
    reached = connected_components(close_prints(groups.select("bits", "first"), distance))
    kept = groups.join(reached, groups["bits"] == reached["a"], "left").groupBy(
        F.coalesce("b", "bits").alias("component_id")).agg(F.min("least").alias("least")).select(
        F.col("least._key").alias("_kept"))
    left = keyed.join(kept.hint("merge"), keyed["_key"] == kept["_kept"], "left_semi")
    return left.dropDuplicates(["_key"]).select("document.*")
