"""Count the tokens of texts under a byte-level BPE vocabulary, merging only where needed.

Which vocabulary strings encode alone as one token is proven once by encoding
each of them. Texts are then cut into the tokenizer's pre-tokens; those strings
count as one directly and only the others go through the merges, each distinct
one once per run of texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fraudlens.llm.text import batches

# How byte-level BPE of this family cuts texts before merging.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A space between a word and a letter always starts a pre-token, so texts may be cut there.
SAFE_CUT = regex.compile(r"(?<=\S) (?=\p{L})")
PART = 1_000_000
REMEMBERED = 1_000_000


def single_tokens(tokenizer: Tokenizer) -> list[str]:
    """Vocabulary strings that encode alone as exactly one token."""
    added = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    strings = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    strings = sorted({s for s in strings if s and "�" not in s} - added)
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return [s for s, e in zip(strings, encoded, strict=True) if len(e.ids) == 1]


class TokenCounter:
    """Token counts of texts, equal to those of the tokenizer in the file at ``path``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.single = dict.fromkeys(single_tokens(self.tokenizer), 1)
        self.known = dict(self.single)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def _merged(self, strings: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)]

    def _parts(self, text: str) -> Iterator[str]:
        first = 0
        while len(text) - first > PART and (cut := SAFE_CUT.search(text, first + PART)):
            yield text[first:cut.start()]
            first = cut.start()
        yield text[first:]

    def _count(self, texts: list[str]) -> list[int]:
        cut = [PRE_TOKEN.findall(t) for t in texts]
        every = set().union(*cut)
        new = list(every.difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known = dict(self.single)
            new = list(every.difference(self.known))
        self.known.update(zip(new, self._merged(new), strict=True))
        return [sum(map(self.known.__getitem__, pre)) for pre in cut]

    def count(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each text; null counts as empty."""
        out = [0] * len(texts)
        plain = []
        for i, text in enumerate(texts):
            if text and any(a in text for a in self.added):
                out[i] = self._merged([text])[0]  # strings of special tokens are tokens of their own
            elif text and len(text) > PART:
                out[i] = sum(self._count([part])[0] for part in self._parts(text))
            elif text:
                plain.append(i)
        for first, last in batches([texts[i] for i in plain]):
            own = plain[first:last]
            for i, n in zip(own, self._count([texts[i] for i in own]), strict=True):
                out[i] = n
        return out


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks fill the cores
    return TokenCounter(path)


def count_tokens(docs: DataFrame, limit: int = 512, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every document, repeated rows included.

    ``vocabulary`` is a tokenizer file that every executor has; by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        for batch in source:
            texts = batch.column("text").to_pylist()
            tokens = pa.array(counter.count(texts), pa.int64())
            size = pa.array([len((t or "").encode()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), size, tokens, pa.array([n.as_py() > limit for n in tokens])],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
