"""Align the tokens that two tokenizers make of the same texts.

Both vocabularies' tokens stand for bytes, so a token is a range of bytes of its
text. Matrices of tokens by bytes give the links: the product of one with the other
transposed has a one where two tokens share a byte. Taken for the last bytes only,
it links tokens that end together; those places cut the text into groups, and the
product of the matrices of tokens by groups links the tokens of a group.

Neither tokenizer joins anything across a single space between two other
characters. So texts are cut there and each distinct piece is encoded and aligned
once per run of texts; a document's alignment is that of its pieces in a row.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fraudlens.llm.incidence import Incidence
from fraudlens.llm.text import batches
from fraudlens.session import cut_lineage

CUT = re.compile(r"(?<=\S) (?=\S)")
REMEMBERED = 300_000  # pieces
LONG = 100  # characters; longer pieces aren't remembered
COMMON = 400_000  # pairs of token ids whose counts every task gets; the others are joined


class Piece(NamedTuple):
    """Alignment of a piece of text: its groups as text, the codes of its linked pairs, and numbers."""

    groups: str
    links: bytes
    n_a: int
    n_b: int
    n_groups: int
    n_overlaps: int
    n_shared: int
    whole: bool


def byte_level_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes have the
    characters from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns texts under a byte-level BPE vocabulary (a) and a piece vocabulary with byte fallback (b)."""

    def __init__(self, path_a: str, path_b: str):
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        of = byte_level_bytes()
        tokens = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.bytes_a = [bytes(of[c] for c in t) if all(c in of for c in t) else t.encode() for t in tokens]
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.length_a, self.length_b = (np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b))
        self.size_b = len(self.bytes_b)
        if len(tokens) * self.size_b > 1 << 32:
            raise ValueError("Pairs of these vocabularies don't fit in four bytes.")
        self.known: dict[str, Piece] = {}

    def tokens(self, pieces: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each piece with a space before it, which the second tokenizer adds itself."""
        return ([e.ids for e in self.a.encode_batch_fast([" " + p for p in pieces], add_special_tokens=False)],
                self.b.encode(pieces, num_threads=1))

    def align(self, pieces: list[str]) -> list[Piece]:
        """The alignment of each piece, worked out for all of them in one set of matrices."""
        ids_a, ids_b = self.tokens(pieces)
        whole = []
        for piece, a, b in zip(pieces, ids_a, ids_b, strict=True):
            text = (" " + piece).encode()
            whole.append(b"".join([self.bytes_a[i] for i in a]) == text == b"".join([self.bytes_b[i] for i in b]))
        if not all(whole):
            ids_a, ids_b = ([i if w else [] for i, w in zip(ids, whole, strict=True)] for ids in (ids_a, ids_b))
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (ids_a, ids_b))
        a, b = (np.fromiter((i for own in ids for i in own), np.int64, int(n.sum())) for ids, n in ((ids_a, n_a), (ids_b, n_b)))
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        size = int(ends_a[-1]) if len(ends_a) else 0
        last_a, last_b = Incidence.ranges(ends_a - 1, ends_a, size), Incidence.ranges(ends_b - 1, ends_b, size)
        end_a, end_b = last_a.product(last_b.transposed())
        links = (a[end_a] * self.size_b + b[end_b]).astype("<u4")
        cuts = ends_a[end_a]
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        in_a, in_b = (Incidence.ranges(g, g + 1, len(cuts)) for g in (group_a, group_b))
        shared = in_a.product(in_b.transposed())[0]
        over = Incidence.ranges(ends_a - self.length_a[a], ends_a, size).product(
            Incidence.ranges(ends_b - self.length_b[b], ends_b, size).transposed())[0]
        # Everything by piece: pieces follow each other, so running numbers cut all arrays.
        upto_a = np.cumsum(n_a)
        owner = np.repeat(np.arange(len(pieces)), n_a)
        count = lambda rows: np.bincount(owner[rows], minlength=len(pieces)).tolist()
        n_groups = np.bincount(owner[end_a], minlength=len(pieces))
        upto = np.cumsum(n_groups).tolist()
        texts = self._group_texts(a, b, in_a.transposed(), in_b.transposed())
        held = links.tobytes()
        return [Piece(";".join(texts[g - n:g]), held[4 * (g - n):4 * g], *numbers)
                for g, n, *numbers in zip(upto, n_groups.tolist(), n_a.tolist(), n_b.tolist(), n_groups.tolist(),
                                          count(over), count(shared), whole, strict=True)] if len(upto_a) else []

    @staticmethod
    def _group_texts(a: np.ndarray, b: np.ndarray, in_a: Incidence, in_b: Incidence) -> list[str]:
        """Each group's token ids, as ``a1,a2|b1``."""
        a, b = (list(map(str, x[m.columns].tolist())) for x, m in ((a, in_a), (b, in_b)))
        sa, sb = in_a.starts.tolist(), in_b.starts.tolist()
        return [f"{a[i] if j - i == 1 else ','.join(a[i:j])}|{b[k] if m - k == 1 else ','.join(b[k:m])}"
                for i, j, k, m in zip(sa, sa[1:], sb, sb[1:], strict=False)]

    def documents(self, texts: list[str | None]) -> list[Piece]:
        """The alignment of each text; null and empty ones and those that a vocabulary can't give back have no tokens."""
        cut = [CUT.split(t) if t else [] for t in texts]
        new = list(set().union(*cut).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {}
            new = list(set().union(*cut))
        for first, last in batches(new, 500_000):
            self.known.update(zip(new[first:last], self.align(new[first:last]), strict=True))
        out = []
        for pieces in cut:
            groups, links, *numbers, whole = zip(*map(self.known.__getitem__, pieces), strict=True) if pieces else ((), (), (), (False,))
            if all(whole):
                out.append(Piece(";".join(groups), b"".join(links), *map(sum, numbers), True))
            else:
                out.append(Piece("", b"", 0, 0, 0, 0, 0, False))
        for piece in new:
            if len(piece) > LONG:
                del self.known[piece]
        return out


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks fill the cores
    return Aligner(path_a, path_b)


def paths(a: str | None, b: str | None) -> tuple[str, str]:
    """Vocabulary files; by default those in the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    return a or os.path.join(folder, "byte_bpe_50k.json"), b or os.path.join(folder, "piece_bpe_32k.model")


NUMBERS = ("n_a", "n_b", "n_groups", "n_overlaps", "n_shared")


def align_documents(docs: DataFrame, a: str | None = None, b: str | None = None) -> DataFrame:
    """``doc_id``, numbers, ``groups`` and ``links`` of every document.

    ``groups`` lists the token ids of both vocabularies up to each place where
    tokens of both end, as ``a1,a2|b1;a3|b2``. ``links`` has four bytes for each
    pair of tokens that end together: the id of a times the size of b's
    vocabulary, plus the id of b. ``n_overlaps`` counts pairs that share a byte
    and ``n_shared`` those that share a group. Texts without tokens have zeros and
    empty values; repeated rows stay. ``a`` and ``b`` are vocabulary files that
    every executor has.
    """

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(*paths(a, b))
        for batch in source:
            texts = batch.column("text").to_pylist()
            for first, last in batches(texts, 1_000_000):
                found = known.documents(texts[first:last])
                numbers = [pa.array([getattr(d, n) for d in found], pa.int64()) for n in NUMBERS]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, last - first), *numbers, pa.array([d.groups for d in found], pa.string()),
                    pa.array([d.links for d in found], pa.binary())], ["doc_id", *NUMBERS, "groups", "links"])

    fields = ", ".join(f"{n} bigint" for n in NUMBERS)
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id bigint, {fields}, groups string, links binary")


def link_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """``pair``, ``n`` and ``best`` of every pair of token ids linked anywhere.

    ``n`` counts its links in all documents; ``best`` tells whether no other pair
    with the same id of b has more.
    """

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            pairs, n = np.unique(np.frombuffer(b"".join(batch.column("links").to_pylist()), "<u4"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], ["pair", "n"])

    counts = aligned.select("links").mapInArrow(run, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = cut_lineage(counts.withColumn("b", F.col("pair") % size_b))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return cut_lineage(counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("best")))


def add_link_counts(aligned: DataFrame, b: str | None = None) -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` (links of ``best`` pairs) and ``count_sum`` (their pairs' counts added up).

    ``b`` is the second vocabulary's file, as for ``align_documents``. Counts of the
    most frequent pairs, at most ``COMMON`` of them, go to every task; links of
    other pairs are joined with the table of counts.
    """
    size_b = sentencepiece.SentencePieceProcessor(model_file=paths(None, b)[1]).get_piece_size()
    names = [c for c in aligned.columns if c != "links"]
    aligned = cut_lineage(aligned.withColumn("_row", F.monotonically_increasing_id()))
    counts = link_counts(aligned, size_b)
    head = counts.orderBy(F.desc("n"), "pair").limit(COMMON).orderBy("pair").toArrow()
    pairs, n, best = (head.column(c).to_numpy() for c in ("pair", "n", "best"))
    common = aligned.sparkSession.sparkContext.broadcast((pairs.astype("<u4"), n, best.astype(bool)))

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = common.value
        for batch in source:
            own = batch.column("links").to_pylist()
            sizes = np.array([len(x) // 4 for x in own], np.int64)
            links = np.frombuffer(b"".join(own), "<u4")
            at = np.minimum(np.searchsorted(pairs, links), max(len(pairs) - 1, 0))
            held = pairs[at] == links if len(pairs) else np.zeros(len(links), bool)
            ends = np.concatenate(([0], np.cumsum(sizes)))
            total = lambda values, ends=ends: np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[ends])
            rare = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(~held)))[ends].astype(np.int32)),
                                            pa.array(links[~held].astype(np.int64)))
            known = (n[at] * held, best[at] & held) if len(pairs) else (held, held)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), pa.array(sizes), pa.array(total(known[1])), pa.array(total(known[0])), rare],
                ["_row", "n_links", "_best", "_sum", "_rare"])

    summed = cut_lineage(aligned.select("_row", "links").mapInArrow(
        run, "_row bigint, n_links bigint, _best bigint, _sum bigint, _rare array<bigint>"))
    rare = summed.select("_row", F.explode("_rare").alias("pair")).join(counts, "pair").groupBy("_row").agg(
        F.sum(F.col("best").cast("bigint")).alias("_more_best"), F.sum("n").alias("_more"))
    more = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return aligned.drop("links").join(summed.drop("_rare"), "_row").join(rare, "_row", "left").select(
        *names, "n_links", (F.col("_best") + more("_more_best")).alias("n_best"), (F.col("_sum") + more("_more")).alias("count_sum"))
