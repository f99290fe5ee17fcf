"""Hashed byte n-grams of texts, and linear scores over them.

A gram's bucket follows from its bytes alone, so a model is a table of numbers
by bucket of a fixed size, whatever the texts hold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_STEP = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)


def gram_buckets(data: np.ndarray, widths: Iterable[int], bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (width, bucket of the gram that begins at each byte) for ascending ``widths``."""
    codes, have = data.astype(np.uint32) + np.uint32(1), 1
    for width in widths:
        while have < width:
            codes = codes[:-1] * _STEP + data[have:] + np.uint32(1)
            have += 1
        if len(codes):
            yield width, (codes * _SPREAD) >> np.uint32(32 - bits)


def run_sums(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Sum of ``values[start:stop]`` for each ascending, disjoint pair; 0 where it is empty."""
    sums = np.zeros((len(starts), *values.shape[1:]))
    full = stops > starts
    if full.any():
        edges = np.column_stack([starts[full], stops[full]]).ravel()
        padded = np.concatenate([values, np.zeros((1, *values.shape[1:]), values.dtype)])
        sums[full] = np.add.reduceat(padded, edges, axis=0, dtype=np.float64)[::2]
    return sums


def sample_ids(rows, key: str, label: str, per_label: int):
    """Up to ``per_label`` (key, label) rows of each label, chosen by a hash of the key."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    place = F.row_number().over(Window.partitionBy(label).orderBy(F.xxhash64(key), key))
    return rows.select(key, label).distinct().withColumn("_place", place).where(F.col("_place") <= per_label) \
        .select(key, label)
