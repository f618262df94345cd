"""A trie of n-grams in memory-mapped files, looked up by whole arrays of words.

Level one holds words by their hashes; a word's place there is its number. Every
later level holds the n-grams one word longer, those with the same context together
and in order of their last words. For each context, an n-gram of the level before,
an Elias-Fano coded pointer tells where its successors begin, so only the number of
the last word and a quantised probability are stored of each. A lookup searches the
successors of its context.

A level is cut by ranges of contexts into shards, one file each in a folder that
all executors see. Tasks write them and tasks map them; of a file in a remote store
each machine keeps one copy.
"""

from __future__ import annotations

import hashlib
import json
import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyarrow import fs

from fraudlens.llm import elias_fano

_LOW = 0xFFFFFFFF


def joined(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys that order n-grams by the places of their contexts and last words."""
    return (context << 32) | word


def parted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the contexts and of the last words."""
    return (keys >> 32) & _LOW, keys & _LOW


def store(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write arrays to a new file of the folder; returns what ``opened`` needs to map it."""
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    name, at, layout = f"{uuid.uuid4().hex}.bin", 0, {}
    with files.open_output_stream(f"{root}/{name}") as out:
        for key, array in arrays.items():
            data = np.ascontiguousarray(array).tobytes()
            layout[key] = (array.dtype.str, array.shape, at)
            out.write(data + bytes(-len(data) % 8))
            at += len(data) + -len(data) % 8
    return json.dumps([f"{folder}/{name}", layout])


def local_copy(uri: str) -> str:
    """Path of a file that this machine can map: the file itself, or a copy of a remote one made once a machine."""
    files, path = fs.FileSystem.from_uri(uri)
    if isinstance(files, fs.LocalFileSystem):
        return path
    copy = os.path.join(tempfile.gettempdir(), f"ngrams-{hashlib.sha256(uri.encode()).hexdigest()}")
    if not os.path.exists(copy):
        part = f"{copy}-{uuid.uuid4().hex}"
        with files.open_input_stream(path) as source, open(part, "wb") as out:
            shutil.copyfileobj(source, out)
        os.replace(part, copy)
    return copy


@lru_cache(maxsize=100_000)
def opened(stored: str) -> dict[str, np.ndarray]:
    """Map the arrays of a file; only the pages that lookups touch are loaded."""
    uri, layout = json.loads(stored)
    path = local_copy(uri)
    data = np.memmap(path, np.uint8, "r").view(np.ndarray) if os.path.getsize(path) else np.zeros(0, np.uint8)
    return {key: data[at:at + np.dtype(kind).itemsize * int(np.prod(shape))].view(kind).reshape(shape)
            for key, (kind, shape, at) in layout.items()}


class Level:
    """The shards of a level in order: first key (hash or context), number of entries and file of each."""

    def __init__(self, shards: list[tuple[int, int, str]]):
        self.keys = np.array([k for k, _, _ in shards], np.int64)
        self.starts = np.concatenate(([0], np.cumsum([n for _, n, _ in shards], dtype=np.int64)))
        self.files = [f for *_, f in shards]

    def _by(self, edges: np.ndarray, asked: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Shards whose range holds some of the values, with the places of those."""
        shard = np.searchsorted(edges, asked, side="right") - 1
        if len(self.files) == 1:
            yield 0, np.flatnonzero(shard >= 0)
            return
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(len(self.files) + 1))
        for k in np.flatnonzero(np.diff(cuts)).tolist():
            yield k, order[cuts[k]:cuts[k + 1]]

    def by_key(self, asked: np.ndarray) -> Iterator[tuple[int, int, dict[str, np.ndarray], np.ndarray]]:
        """First key, first place and arrays of each shard that may hold some keys, with the places of those keys."""
        for k, at in self._by(self.keys, asked) if self.files else ():
            yield int(self.keys[k]), int(self.starts[k]), opened(self.files[k]), at

    def value(self, name: str, places: np.ndarray) -> np.ndarray:
        """An array's values for the entries at some places of the level."""
        out = np.zeros(len(places), np.int64 if name != "probs" else np.float64)
        for k, at in self._by(self.starts[:-1], places) if self.files else ():
            out[at] = opened(self.files[k])[name][places[at] - self.starts[k]]
        return out


class Trie:
    """The levels of an n-gram model."""

    def __init__(self, levels: list[Level], total: int, distinct: int):
        self.levels = levels
        self.order, self.total, self.distinct = len(levels), total, distinct

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """log10 probability of words by their count, smoothed by a tenth of a word each."""
        return np.log10((counts + 0.1) / (self.total + 0.1 * (self.distinct + 1)))

    def words(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word, its place in level one, or -1."""
        distinct, back = np.unique(hashes.view(np.int64), return_inverse=True)
        out = np.full(len(distinct), -1)
        for _, start, shard, at in self.levels[0].by_key(distinct):
            found = np.minimum(np.searchsorted(shard["hashes"], distinct[at]), len(shard["hashes"]) - 1)
            out[at] = np.where(shard["hashes"][found] == distinct[at], start + found, -1)
        return out[back]

    def successors(self, level: int, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Place in ``level`` (from 1 up) of each word after its context, a place in the level before; -1 where absent."""
        held = np.flatnonzero((context >= 0) & (word >= 0))
        keys, back = np.unique(joined(context[held], word[held]), return_inverse=True)
        contexts, words = parted(keys)
        places = np.full(len(keys), -1)
        for first, start, shard, at in self.levels[level].by_key(contexts):
            own = contexts[at] - first
            at = at[own < shard["backoff"].size]
            # Neighbouring keys mostly share their context, whose pointers are then decoded once.
            distinct, which = np.unique(contexts[at] - first, return_inverse=True)
            low = elias_fano.decode(shard, distinct)[which]
            end = elias_fano.decode(shard, distinct + 1)[which]
            high, asked = end.copy(), words[at]
            while (low < high).any():
                middle = (low + high) // 2
                less = (low < high) & (shard["words"][np.minimum(middle, len(shard["words"]) - 1)] < asked)
                high = np.where((low < high) & ~less, middle, high)
                low = np.where(less, middle + 1, low)
            found = (low < end) & (shard["words"][np.minimum(low, len(shard["words"]) - 1)] == asked)
            places[at] = np.where(found, start + low, -1)
        out = np.full(len(context), -1)
        out[held] = places[back]
        return out

    def parents(self, level: int, places: np.ndarray) -> np.ndarray:
        """The contexts of the n-grams at some places of a level, as places in the level before."""
        held, out = self.levels[level], np.zeros(len(places), np.int64)
        for k, at in held._by(held.starts[:-1], places):
            shard, own = opened(held.files[k]), places[at] - held.starts[k]
            low, high = np.zeros(len(at), np.int64), np.full(len(at), shard["backoff"].size)
            while (high - low > 1).any():  # the last context whose successors begin at the place or before
                middle = (low + high) // 2
                before = elias_fano.decode(shard, middle) <= own
                low, high = np.where(before, middle, low), np.where(before, high, middle)
            out[at] = held.keys[k] + low
        return out

    def shorter(self, level: int, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Place in the level before ``level`` of each n-gram without its first word."""
        if level == 1:
            return word
        last = self.levels[level - 1].value("words", context)
        before = self.shorter(level - 1, self.parents(level - 1, context), last) if level > 2 else last
        return self.successors(level - 1, before, word)

    def backoff(self, level: int, places: np.ndarray) -> np.ndarray:
        """log10 of what the successors of some n-grams of a level leave to shorter contexts; 0 for those without any."""
        out = np.zeros(len(places))
        for first, _, shard, at in self.levels[level + 1].by_key(places):
            own = places[at] - first
            inside = own < shard["backoff"].size
            out[at[inside]] = shard["backoff"][own[inside]]
        return out

    def probs(self, level: int, places: np.ndarray) -> np.ndarray:
        """log10 probability of the n-grams at some places of a level."""
        return self.levels[level].value("probs", places) if level else self.unigram(self.levels[0].value("counts", places))

    def places(self, words: np.ndarray, position: np.ndarray, depth: int | None = None) -> list[np.ndarray]:
        """For each level, the place of the n-gram that ends at each word; ``position`` counts words within a text."""
        out = [words]
        for level in range(1, depth or self.order):
            before = np.where(position >= level, np.concatenate(([-1], out[-1][:-1])), -1)
            # An n-gram can only be held if the shorter one that ends with the same word is.
            before = np.where(out[-1] >= 0, before, -1)
            out.append(self.successors(level, before, words))
        return out

    def scores(self, places: list[np.ndarray], position: np.ndarray, unigram: np.ndarray) -> np.ndarray:
        """log10 probability of each word after those before it, from the longest n-gram held."""
        out = unigram.copy()
        for level in range(1, len(places)):
            before = np.where(position >= level, np.concatenate(([-1], places[level - 1][:-1])), -1)
            follows, held = np.flatnonzero(before >= 0), np.flatnonzero(places[level] >= 0)
            out[follows] += self.backoff(level - 1, before[follows])
            out[held] = self.probs(level, places[level][held])
        return out
