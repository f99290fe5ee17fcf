"""Find and collapse stretches of words that repeat with a period.

A run is a stretch whose words recur ``period`` words later, at least twice over and
at least ``SHORTEST`` words long, that no word before or after it prolongs.  Such a run
holds a stretch of words and its repetition one period on.  If the period is at least
``w``, so is that stretch, so for periods from ``w`` to ``2 * w`` it is enough to index the
sequences of ``w`` words and to look at pairs of equal ones that far apart; ``w`` starts at
six, which even the shortest runs repeat, and doubles.  All pairs that one run gives for
one distance lie on one diagonal.  Only the first of a diagonal is extended: a pair whose
words before are equal as well is covered by an earlier one.  Where a sequence overlaps
its own repetition, only the ends of such a chain are paired, so a text of one word over
and over costs no more than another.

NULL and empty texts have no runs.  Repeated rows each get their result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bpe import Numbered

SHORTEST = 12
_SEED = SHORTEST // 2
_CHUNK_WORDS = 250_000
_RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _again(places: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ascending ``places`` whose key occurs more than once, by key, and a number for each key."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = np.diff(keys[order]) != 0
    group = np.cumsum(new) - 1
    several = np.bincount(group)[group] > 1 if len(order) else new
    return places[order[several]], group[several]


def _seeds(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the shortest sequences that occur again, with a number for equal ones."""
    pairs = ids[:-1] * (int(ids.max()) + 1) + ids[1:]
    # words that occur once cannot be part of it, which leaves few places in most texts
    places, group = _again(np.arange(len(pairs)), pairs)
    for _ in range(2):  # to four words, then to six
        marks = np.full(len(ids) + 2, -1)
        marks[places] = group
        places = np.sort(places)
        places = places[marks[places + 2] >= 0]
        places, group = _again(places, marks[places] * len(ids) + marks[places + 2])
    return places, group


def _spread(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which range, each number in it) for all ranges."""
    sizes = np.maximum(ends - begins, 0)
    which = np.repeat(np.arange(len(sizes)), sizes)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begins[which]


def _pairs(ids: np.ndarray, places: np.ndarray, group: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """First pairs of all diagonals: equal sequences of ``width`` words, ``width`` to twice that apart."""
    least, most = (1 if width == _SEED else width), 2 * width
    at = group * (len(ids) + most + 1) + places  # ascending; other groups are further away than ``most``
    ends = np.ones(len(at), bool)
    ends[1:] = np.diff(at) > width // 2
    own = np.flatnonzero(ends)
    which, later = _spread(np.searchsorted(at, at[own] + least), np.searchsorted(at, at[own] + most))
    back, earlier = _spread(np.searchsorted(at, at[own] - most, "right"), np.searchsorted(at, at[own] - least, "right"))
    a = places[np.concatenate([own[which], earlier])]
    b = places[np.concatenate([later, own[back]])]
    first = ids[a - 1] != ids[b - 1]
    return a[first], b[first]


def word_runs(ids: np.ndarray) -> np.ndarray:
    """(start, length, smallest period) of every run in ``ids``, by start, then period.

    Equal numbers stand for equal words.  Several texts may follow each other if they share no number.
    """
    if len(ids) < SHORTEST:
        return np.zeros((0, 3), np.int64)
    padded = np.append(ids, -1)
    levels, found = [], []
    width, (places, group) = _SEED, _seeds(ids)
    while len(places):
        marks = np.full(len(ids) + 1, -1)
        marks[places] = group
        levels.append((width, marks))
        found.append(_pairs(padded, places, group, width))
        places = np.sort(places)
        places = places[places + width < len(ids)]
        places = places[marks[places + width] >= 0]
        places, group = _again(places, marks[places] * len(ids) + marks[places + width])
        width *= 2
    if not found:
        return np.zeros((0, 3), np.int64)
    a, b = (np.concatenate(side) for side in zip(*found))
    same = np.zeros(len(a), np.int64)
    for width, marks in [*reversed(levels), (1, padded)]:
        more = np.arange(len(a))
        while len(more):
            mark = marks[a[more] + same[more]]
            more = more[(mark >= 0) & (mark == marks[b[more] + same[more]])]
            same[more] += width
    period = b - a
    runs = np.column_stack([a, same + period, period])[same >= np.maximum(SHORTEST - period, period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # multiples of a period span the same words
    new = np.ones(len(runs), bool)
    new[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: list[list[bytes]]) -> tuple[list[np.ndarray], list[bytes]]:
    """Runs of each text, given as words, and its words without those that only repeat a run's first period."""
    edges = np.cumsum([0, *map(len, texts)])
    ids = np.empty(edges[-1], np.int64)
    taken = 0
    for text, begin in zip(texts, edges):
        numbers = Numbered()
        ids[begin:begin + len(text)] = np.fromiter(map(numbers.__getitem__, text), np.int64, len(text))
        ids[begin:begin + len(text)] += taken
        taken += len(numbers)
    runs = word_runs(ids)
    steps = np.zeros(len(ids) + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    dropped = np.cumsum(steps) > 0
    first = np.searchsorted(runs[:, 0], edges)
    own = [runs[i:j] - [begin, 0, 0] for i, j, begin in zip(first, first[1:], edges)]
    return own, [b" ".join(text) if not len(r) else b" ".join(text[i] for i in np.flatnonzero(~dropped[begin:begin + len(text)]))
                 for text, r, begin in zip(texts, own, edges)]


def _chunks(column: pa.Array) -> Iterator[list[list[bytes]]]:
    """The texts' words, in lists of texts of limited size; a longer text comes alone."""
    chunk, size = [], 0
    for text in column.cast(pa.large_binary()):
        words = (text.as_py() or b"").split()  # splits at ASCII white space only
        if chunk and size + len(words) > _CHUNK_WORDS:
            yield chunk
            chunk, size = [], 0
        chunk.append(words)
        size += len(words)
    yield chunk


def collapse_runs(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, runs, collapsed) for every document.

    ``runs`` lists start, length and period in words, by start, then period.  ``collapsed``
    is the text's words, joined by one space, without those that lie in a run after its first period.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_collapse(chunk) for chunk in _chunks(batch.column(1))]
            runs = list(chain.from_iterable(part[0] for part in parts))
            flat = np.concatenate([np.zeros((0, 3), np.int64), *runs])
            offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
            entries = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(_RUN_TYPE))
            texts = pa.array(list(chain.from_iterable(part[1] for part in parts)), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets, entries), texts.cast(pa.string())],
                [key, "runs", "collapsed"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).mapInArrow(
        collapse, f"`{key}` {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def summarise_runs(documents: DataFrame) -> DataFrame:
    """Per document the number of its runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs of equal length the first counts, then the one of the smaller period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(documents).withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"), F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.expr("1000 * _longest.length div -_longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
