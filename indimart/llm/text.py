"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def text_key(text: str | Column) -> Column:
    """128-bit digest naming a text; a null text has the key of an empty one."""
    return F.md5(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")))


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; nulls give empty bytes."""
    kind = pa.large_binary() if pa.types.is_large_string(texts.type) else pa.binary()
    return [text or b"" for text in texts.cast(kind).to_pylist()]


_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: A random number for each byte; blanks count nothing.
_BYTES = np.where(_BLANK, 0, np.random.PCG64(1).random_raw(256)).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    found = np.full((2, n), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
    found[:, 0] = 1
    return tuple(np.cumprod(found, axis=1, dtype=np.uint64))


def word_ids(texts: list[bytes], words: int = 16_384) -> tuple[np.ndarray, np.ndarray]:
    """Negative 63-bit numbers of all words, and how many words each text has.

    Words are runs of non-white-space in ASCII lower case. A word's number is a polynomial
    of its bytes, mixed, so that ``words`` at a time are found without a loop over them.
    """
    joined = np.frombuffer(b"\n".join([b"", *texts, b""]).lower(), np.uint8)
    blank = _BLANK[joined]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    found = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), words):
        part = starts[i : i + words]
        letters = _BYTES[joined[part[0] : starts[i + words] if i + words < len(starts) else len(joined)]]
        powers, inverse = _powers(1 << len(letters).bit_length())
        letters *= powers[: len(letters)]
        part = part - part[0]
        found[i : i + words] = np.add.reduceat(letters, part) * inverse[part]
    for shift in (32, 29):
        found ^= found >> np.uint64(shift)
        found *= np.uint64(0xBF58476D1CE4E5B9)
    ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    return -1 - (found >> np.uint64(1)).astype(np.int64), np.diff(np.searchsorted(starts, ends), prepend=0)


class Memo(dict):
    """Remembers a function's results in two generations, so memory stays bounded.

    When the younger generation is full it becomes the older one; keys still in
    use move back as they are asked for, and the others are forgotten.
    """

    def __init__(self, compute: Callable, size: int = 250_000) -> None:
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
