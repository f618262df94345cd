"""What the corpus operators mean by words, and hashes of them.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Column functions serve the jobs that stay in
Spark's own expressions; the NumPy functions serve Arrow batches inside tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES.encode())] = True
# Odd multiplier of the polynomial word hash and one random value per byte.
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20_231)).integers(1, 2**64, 256, np.uint64)


def pieces(text: Column) -> Column:
    """A text (null: empty) cut at every single space character; words and empty strings between neighbouring spaces.

    Replacing the rarer space characters and splitting at one character is
    several times faster than splitting by a pattern.
    """
    text = F.coalesce(text, F.lit(""))
    for space in SPACES[1:]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.split(text, " ")


def words(text: Column) -> Column:
    """The words of a text, in order; null and blank texts have none."""
    return F.filter(pieces(text), lambda x: x != "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it.

    Inside a lambda Spark would otherwise evaluate the expression once per
    element.
    """
    return F.transform(F.array(value), body).getItem(0)


def lower_bytes(text: str | None) -> bytes:
    """UTF-8 of a text with A-Z in lower case; other letters stay as they are."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so any part of them is usable as a hash."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of some texts, and the number of words of each text.

    One pass of array operations over the joined bytes: a word's hash is a
    polynomial of its bytes' random values, mixed at the end.
    """
    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = _IS_SPACE[joined]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    ends = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
    lengths = ends - starts
    powers = np.ones(int(lengths.max()), np.uint64)
    powers[1:] = _BASE
    powers = np.multiply.accumulate(powers)
    inside = np.flatnonzero(~space)
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(inside)) - np.repeat(first, lengths)
    terms = _BYTE_VALUES[joined[inside]] * powers[place]
    hashes = mix(np.add.reduceat(terms, first))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    upto = np.searchsorted(starts, text_ends)
    return hashes, np.diff(np.concatenate(([0], upto)))


def batches(texts: Sequence, limit: int = 4_000_000):
    """Cut a sequence of texts into runs ``(first, last)`` of at most ``limit`` characters, one text at least."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if held and held + n > limit:
            yield first, i
            first, held = i, 0
        held += n
    if first < len(texts):
        yield first, len(texts)
