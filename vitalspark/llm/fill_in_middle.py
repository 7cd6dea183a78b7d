"""Fill-in-the-middle texts: a span moves to the end, so that a model learns to write it from both sides.

A text is cut into prefix, middle and suffix, and each part gets a sentinel
before it.  The bytes then stand in one buffer in the order of the text, and
the wanted order is reached by exchanging neighbouring blocks within that
buffer: reverse each block, then both together.  The same exchange undoes it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Prefix-suffix-middle, suffix-prefix-middle, and texts left as they are.
PSM, SPM, PLAIN = "psm", "spm", "plain"


def exchange(data: bytearray, start: int, cut: int, end: int) -> None:
    """Swap the neighbouring blocks ``start:cut`` and ``cut:end`` of ``data`` in place, by three reversals."""
    view = np.frombuffer(data, np.uint8)
    for lo, hi in ((start, cut), (cut, end), (start, end)):
        view[lo:hi] = view[lo:hi][::-1]


def rotate(text: str, low: int, high: int, form: str) -> str:
    """``text`` with its middle, the characters ``low`` to ``high``, moved to the end, in the given form."""
    if form == PLAIN:
        return text
    data = bytearray(text.encode())
    at = [0, len(text[:low].encode()), len(text[:high].encode())]
    for mark, offset in ((SUFFIX, at[2]), (MIDDLE, at[1]), (PREFIX, at[0])):  # from the end, so that earlier offsets hold
        data[offset:offset] = mark.encode()
    middle, suffix = at[1] + len(PREFIX), at[2] + len(PREFIX) + len(MIDDLE)
    exchange(data, middle if form == PSM else 0, suffix, len(data))
    return data.decode()


def unrotate(output: str, form: str) -> str:
    """The text from which ``rotate`` made ``output``."""
    if form == PLAIN:
        return output
    data = bytearray(output.encode())
    start = data.index(SUFFIX.encode())  # 0 where the suffix comes first
    exchange(data, start, data.index((MIDDLE if form == PSM else PREFIX).encode()), len(data))
    for mark in (PREFIX, MIDDLE, SUFFIX):
        at = data.index(mark.encode())
        del data[at:at + len(mark)]
    return data.decode()


def cuts(text: Column, id: Column, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> Column:
    """Struct ``n, form, low, high``: the characters of a text, its form, and where its middle starts and ends.

    All follow from ``seed`` and ``id`` alone, so reruns agree.  Cuts are
    uniform over all positions, both ends included, so any part may be
    empty.  An empty text and one that contains a sentinel stay plain.  A null
    text counts as empty, a null id as an empty string.
    """
    text = F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    n = F.length(text).cast("long")
    first, second = draws[0] % (n + 1), draws[1] % (n + 1)
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((n == 0) | marked | (draws[2] % 100 >= 100 - plain_percent), PLAIN)
            .when(draws[3] % 100 < spm_percent, SPM).otherwise(PSM))
    return F.struct(n.alias("n"), form.alias("form"), F.least(first, second).alias("low"), F.greatest(first, second).alias("high"))


def transformed(text: Column, cut: Column) -> Column:
    """Whole texts in the form and with the cuts of ``cut``; a null text becomes an empty one."""

    def moved(texts: pd.Series, low: pd.Series, high: pd.Series, form: pd.Series) -> pd.Series:
        return pd.Series(map(rotate, texts, low, high, form), dtype=object)

    moved.__annotations__ = dict.fromkeys(("texts", "low", "high", "form", "return"), pd.Series)
    return F.pandas_udf(moved, "string")(F.coalesce(text, F.lit("")), cut["low"], cut["high"], cut["form"])


def restored(output: Column, form: Column) -> Column:
    """The exact texts before ``transformed``, from its output and their form."""

    def back(outputs: pd.Series, form: pd.Series) -> pd.Series:
        return pd.Series(map(unrotate, outputs, form), dtype=object)

    back.__annotations__ = dict.fromkeys(("outputs", "form", "return"), pd.Series)
    return F.pandas_udf(back, "string")(output, form)
