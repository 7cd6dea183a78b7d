"""Document fingerprints that compare texts of very unequal length.

A fingerprint keeps every shingle hash below a fixed fraction of the hash
range, so it grows with the text, fingerprints of parts merge into that of
the whole, and the overlap of two of them estimates how much of the smaller
text the larger one contains.  Short texts keep their lowest hashes instead,
so that they are compared as surely.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of a shingle.
SHINGLE = 16
#: Hashes have 40 bits; those below 1/32 of the range are kept, and at least the lowest 64.
RANGE, KEPT_BELOW, LEAST = 1 << 40, 1 << 35, 64
#: Bytes hashed at a time.
PIECE = 1 << 20


def _hashes(padded: bytes) -> np.ndarray:
    n = len(padded) - SHINGLE + 1
    low, high = (np.ndarray((n,), "<u8", padded, at, (1,)) for at in (0, 8))  # eight bytes from every position on
    h = low * np.uint64(0x9E3779B97F4A7C15) ^ high * np.uint64(0xC2B2AE3D27D4EB4F)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h >> np.uint64(24)


def sketch(text: str | None) -> np.ndarray:
    """The kept hashes of a whole text, ascending. Null counts as empty.

    The text is padded, so that the shortest one has shingles too.
    """
    pad = b"\0" * (SHINGLE - 1)
    data = pad + (text or "").encode() + pad
    kept = np.zeros(0, np.uint64)
    for lo in range(0, len(data) - SHINGLE + 1, PIECE):
        kept = merge(kept, _hashes(data[lo:lo + PIECE + SHINGLE - 1]))
    return kept


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts' shingles together, from their sketches."""
    low = np.unique(np.concatenate([a[a < KEPT_BELOW], b[b < KEPT_BELOW]]))
    return low if len(low) >= LEAST else np.unique(np.concatenate([a, b]))[:LEAST]


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share (0 to 1) of the smaller text's shingles that the larger text has too."""
    bound = min(_complete_below(a), _complete_below(b))
    a, b = a[a < bound], b[b < bound]
    least = min(len(a), len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / least if least else 0.0


def _complete_below(kept: np.ndarray) -> int:
    """Below this value the sketch has every hash of its text."""
    return RANGE if len(kept) < LEAST else max(KEPT_BELOW, int(kept[-1]) + 1)


def _write(kept: np.ndarray) -> str:
    return base64.b64encode(kept.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()).decode()


def _read(fingerprint: str) -> np.ndarray:
    packed = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, 5)
    return np.pad(packed, ((0, 0), (3, 0))).view(">u8").ravel().astype(np.uint64)


def fingerprint(text: Column) -> Column:
    """The sketch of a whole text as a string. Equal texts have equal fingerprints; null counts as empty."""

    def written(texts: pd.Series) -> pd.Series:
        return pd.Series([_write(sketch(t)) for t in texts], dtype=object)

    written.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(written, "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """``overlap`` of two fingerprints: 1 for equal texts; null if either is null."""

    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else 1.0 if x == y else overlap(_read(x), _read(y)) for x, y in zip(a, b)],
                         dtype=object)

    compared.__annotations__ = {"a": pd.Series, "b": pd.Series, "return": pd.Series}
    return F.pandas_udf(compared, "double")(a, b)
