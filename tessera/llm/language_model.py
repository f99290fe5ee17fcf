"""Score texts with an n-gram language model learnt from the corpus.

The model is a trie of word sequences.  Each level holds, context by context, the
ids of the words that may follow, with a quantised probability; the successors of
a context are a range given by a monotone list of pointers in Elias-Fano form.  A
sequence is looked up by a successor search inside its context's range alone.

Counts cover every training text.  Words and sequences that occur ``LEAST`` times are
kept, however large the corpus.  What a context loses by those that occur less often,
and a fixed weight for the unseen, goes to the next shorter context, so probabilities
still sum to one.

The trie grows with the corpus, so each level is cut into parts: words by their hash,
sequences by their context.  Tasks build the parts and write them to the shared folder,
and each executor maps them into memory; the driver never holds any.

Words are runs of bytes other than ASCII white space, A-Z lower-cased; each text
ends in one end token.  A NULL text is empty: its end token alone is scored.  With no
training texts every token has the probability of an unknown word.
"""

from __future__ import annotations

import os
import pickle
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.grams import run_sums
from tessera.llm.textbytes import mix, text_chunks, word_hashes
from tessera.session import new_work_dir
from tessera.sources.tables import cut_lineage

ORDER = 3
LEAST = 2
END = 1  # hash of the end token
UNSEEN_WEIGHT = 2.0  # count given to what has not been seen after a context
_FEWEST_PARTS = 8
_PART_TOKENS = 1 << 24  # training tokens for each part of a level
_COUNTED_TOKENS = 1 << 21  # tokens counted at once, before and after the shuffle
_STEPS = 24.0  # quantisation steps for a factor of ten
_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)
# place of the k-th one in each byte
_NTH_ONE = np.array([([i for i in range(8) if b >> i & 1] + [0] * 8)[:8] for b in range(256)], np.uint8)


class Pointers:
    """A list of ascending numbers in Elias-Fano form.

    The low byte of each is kept as it is; the rest is a row of bits in which entry
    i is the i-th one, preceded by as many zeros as its high part.
    """

    def __init__(self, low: np.ndarray, bits: np.ndarray, ahead: np.ndarray):
        self.low, self.bits, self.ahead = low, bits, ahead

    @classmethod
    def pack(cls, values: np.ndarray) -> Pointers:
        high = (values >> 8).astype(np.int64) + np.arange(len(values))
        row = np.zeros((int(high[-1]) // 8 + 1) * 8, np.uint8)
        row[high] = 1
        bits = np.packbits(row, bitorder="little")
        return cls((values & 255).astype(np.uint8), bits, np.cumsum(_ONES[bits], dtype=np.int64).astype(np.uint32))

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.ahead, index, "right")
        bits = self.bits[byte]
        nth = index - (self.ahead[byte].astype(np.int64) - _ONES[bits])
        high = byte * 8 + _NTH_ONE[bits, nth] - index
        return (high << 8) | self.low[index]


def quantise(probability: np.ndarray) -> np.ndarray:
    """One byte for a probability: the larger, the smaller; 255 is 0."""
    with np.errstate(divide="ignore"):
        return np.minimum(np.round(-np.log10(probability) * _STEPS), 255).astype(np.uint8)


_VALUES = np.append(10 ** (-np.arange(255) / _STEPS), 0.0)


@dataclass(frozen=True)
class TrieFiles:
    """What tasks need to load a trie: the names of each level's files, words first.

    There are 2 ** ``part_bits`` parts to a level.  ``size`` divides the counts of single
    words, and ``rare`` is the probability of a word that was not kept.
    """

    part_bits: int
    size: int
    rare: float
    levels: tuple[tuple[str, ...], ...] = ()


def pack_part(number: int, arrays: list[np.ndarray]) -> bytes:
    """One part of a level as bytes, to be followed by a line end; all arrays are aligned."""
    head = pickle.dumps((number, [(a.dtype.str, len(a)) for a in arrays]))
    pieces = [len(head).to_bytes(8, "little"), head, *[a.tobytes() for a in arrays]]
    return b"".join(piece + bytes(-len(piece) % 8) for piece in pieces) + bytes(7)


def unpack_parts(data: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The (number, arrays) of each part in the bytes of a file, without copying them."""
    at = 0

    def take(size: int) -> np.ndarray:
        nonlocal at
        piece = data[at:at + size]
        at += size + -size % 8
        return piece

    while at < len(data):
        number, kinds = pickle.loads(take(int(take(8).view(np.int64)[0])))
        yield number, [take(np.dtype(kind).itemsize * size).view(kind) for kind, size in kinds]
        at += 8


def _by_part(parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(part, the places that have it) for each part that occurs."""
    parts = parts.astype(np.uint16)
    order = np.argsort(parts, kind="stable")
    edges = np.flatnonzero(np.diff(parts[order])) + 1
    for places in np.split(order, edges) if len(order) else []:
        yield int(parts[places[0]]), places


class Level:
    """One level's parts; its entries are numbered through, part after part.

    The arrays of a part begin with the word hashes or ids of its entries and their counts.
    """

    def __init__(self, names: tuple[str, ...], part_bits: int):
        self.parts: dict[int, list[np.ndarray]] = {}
        for path in map(SparkFiles.get, names):
            if os.path.getsize(path):
                self.parts.update(unpack_parts(np.asarray(np.memmap(path, np.uint8, "r"))))
        sizes = [len(self.parts[i][0]) if i in self.parts else 0 for i in range(1 << part_bits)]
        self.starts = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])

    def __len__(self) -> int:
        return int(self.starts[-1])

    def counts(self, entries: np.ndarray) -> np.ndarray:
        found = np.zeros(len(entries), np.int64)
        for part, at in _by_part(np.searchsorted(self.starts, entries, "right") - 1):
            found[at] = self.parts[part][1][entries[at] - self.starts[part]]
        return found


class Trie:
    """The words and levels of a trie, mapped into memory."""

    def __init__(self, files: TrieFiles):
        self.files, self.bits = files, files.part_bits
        self.words, *self.levels = [Level(names, files.part_bits) for names in files.levels]

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        """The entry of each hash among the kept words, or -1."""
        found = np.full(len(hashes), -1)
        for part, at in _by_part(hashes & np.uint64((1 << self.bits) - 1)):
            if part in self.words.parts:
                own = self.words.parts[part][0]
                place = np.minimum(np.searchsorted(own, hashes[at]), len(own) - 1)
                hit = own[place] == hashes[at]
                found[at[hit]] = self.words.starts[part] + place[hit]
        return found

    def follow(self, level: int, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up each ``word`` among the successors of its ``context`` in ``level``.

        Returns its entry or -1, its own probability, and the weight of the shorter context.
        """
        found, own, weight = np.full(len(context), -1), np.zeros(len(context)), np.ones(len(context))
        known = np.flatnonzero(context >= 0)
        for part, at in _by_part(context[known] & ((1 << self.bits) - 1)):
            if part not in self.levels[level].parts:
                continue
            ids, _, codes, weights, *packed = self.levels[level].parts[part]
            pointers, at = Pointers(*packed), known[at]
            weight[at] = _VALUES[weights[context[at] >> self.bits]]
            at = at[word[at] >= 0]
            place, wanted = context[at] >> self.bits, word[at]
            low, stop = pointers[place], pointers[place + 1]
            high = stop
            while (low < high).any():
                middle = (low + high) >> 1
                right = (low < high) & (ids[np.minimum(middle, len(ids) - 1)] < wanted)
                low, high = np.where(right, middle + 1, low), np.where(right | (low >= high), high, middle)
            hit = (low < stop) & (ids[np.minimum(low, len(ids) - 1)] == wanted)
            found[at[hit]] = self.levels[level].starts[part] + low[hit]
            own[at[hit]] = _VALUES[codes[low[hit]]]
        return found, own, weight

    def contexts(self, entries: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The entry that ends before each token; none at ``starts``, where texts begin."""
        before = np.concatenate([[-1], entries[:-1]])
        before[starts] = -1
        return before

    def log_probability(self, word: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """log10 of the probability of each token after those before it in its text."""
        chance = np.full(len(word), self.files.rare)
        chance[word >= 0] = (self.words.counts(word[word >= 0]) + 1) / self.files.size
        found = word
        for level in range(len(self.levels)):
            found, own, weight = self.follow(level, self.contexts(found, starts), word)
            chance = own + weight * chance
        return np.log10(np.maximum(chance, 1e-300))


def tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, token hashes, index of each text's first token plus the total)."""
    for first, data, offsets in text_chunks(column):
        words, begins = word_hashes(data, offsets)
        begins = begins + np.arange(len(begins))
        hashes = np.full(begins[-1], END, np.uint64)
        inner = np.ones(len(hashes), bool)
        inner[begins[1:] - 1] = False
        hashes[inner] = words
        yield first, hashes, begins


def _summed(keys: list[np.ndarray], counts: np.ndarray | None = None) -> list[np.ndarray]:
    """Each distinct combination of ``keys`` in ascending order, then its summed ``counts`` (1 each by default)."""
    order = np.lexsort(keys[::-1])
    keys = [key[order] for key in keys]
    new = np.ones(len(order), bool)
    new[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    first = np.flatnonzero(new)
    sums = np.diff(np.append(first, len(order))) if counts is None else np.add.reduceat(counts[order], first) if len(first) else first
    return [*(key[new] for key in keys), sums]


def _packed(context: np.ndarray, word: np.ndarray, counts: np.ndarray) -> bytes:
    """Sequences in ascending order with their counts, in few bytes: steps between contexts are small, and so are most counts."""
    columns = [_narrow(column) for column in (np.diff(context, prepend=0), word, counts)]
    # bytes of equal weight lie together, so those that are always 0 take no space
    return zlib.compress(pickle.dumps([(c.dtype.str, c.view(np.uint8).reshape(len(c), -1).T.tobytes()) for c in columns]), 1)


def _unpacked(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The (context, word, counts) of all packed sequences in ``column``, one after another."""
    found = []
    for packed in column:
        step, word, counts = (np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()
                              for kind, data in pickle.loads(zlib.decompress(packed.as_py())))
        found.append((np.cumsum(step, dtype=np.int64), word.astype(np.int64), counts.astype(np.int64)))
    return [np.concatenate(columns) for columns in zip(*found)]


def _dealt(name: str, number: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One packed row for each ``number``."""
    order = np.argsort(number, kind="stable")
    edges = np.flatnonzero(np.diff(number[order], prepend=-1))
    rows = [_packed(*(column[at] for column in columns)) for at in np.split(order, edges[1:])] if len(order) else []
    return pa.RecordBatch.from_arrays([pa.array(number[order][edges].astype(np.int32)), pa.array(rows, pa.binary())], [name, "packed"])


def count_sequences(texts: DataFrame, find: Callable[[], Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]],
                    total: int, bits: int) -> DataFrame:
    """(part, packed): the (context, word) that occur often enough in the column ``text``, by the last ``bits`` of the context.

    ``find`` gives, in a task, the function from token hashes and text begins to both ids.  Tasks
    count what they read, then equal sequences meet in one of many small shares.
    """
    shares = max(_FEWEST_PARTS, total // _COUNTED_TOKENS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, held, size = find(), [], 0

        def report() -> pa.RecordBatch:
            context, word, counts = _summed([np.concatenate(side) for side in zip(*held)])
            share = mix(context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + word.view(np.uint64)) % np.uint64(shares)
            return _dealt("share", share.astype(np.int64), [context, word, counts])

        for batch in batches:
            for _, hashes, begins in tokens(batch.column(0)):
                held.append(ids_of(hashes, begins))
                size += len(held[-1][0])
                if size > _COUNTED_TOKENS:
                    yield report()
                    held, size = [], 0
        if held:
            yield report()

    def keep(table: pa.Table) -> pa.Table:
        *keys, counts = _unpacked(table["packed"])
        columns = _summed(keys, counts)
        often = columns[2] >= LEAST
        columns = [column[often] for column in columns]
        return pa.Table.from_batches([_dealt("part", columns[0] & ((1 << bits) - 1), columns)])

    return (texts.select("text").mapInArrow(count, "share int, packed binary")
            .groupBy("share").applyInArrow(keep, "part int, packed binary"))


def count_words(texts: DataFrame) -> DataFrame:
    """(key, n): how often each token occurs in the column ``text``; keys are signed hashes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, _ in tokens(batch.column(0)):
                found, counts = _summed([hashes])
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["key", "n"])

    return texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _share_level(files: TrieFiles, parts: DataFrame, build: Callable[[int, pa.Table], list[np.ndarray]]) -> TrieFiles:
    """Have tasks ``build`` the parts of a level from the rows of each ``part``, and every executor fetch them."""
    def pack(table: pa.Table) -> pa.Table:
        number = table["part"][0].as_py()
        return pa.table({"data": pa.array([pack_part(number, build(number, table))], pa.binary())})

    spark = parts.sparkSession
    folder = new_work_dir(spark, "model")
    parts = parts.groupBy("part").applyInArrow(pack, "data binary")
    # a text file takes the bytes as they are, with a line end after each part
    parts.select(F.col("data").cast("string")).write.text(folder, compression="none", lineSep="\n")
    paths = spark.read.text(folder).inputFiles()
    for path in paths:
        spark.sparkContext.addFile(path)
    return replace(files, levels=(*files.levels, tuple(path.rsplit("/", 1)[1] for path in paths)))


def _narrow(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _word_part(number: int, rows: pa.Table) -> list[np.ndarray]:
    hashes = rows["key"].to_numpy().view(np.uint64)
    place = np.argsort(hashes)
    return [hashes[place], _narrow(rows["n"].to_numpy()[place])]


def train_trie(texts: DataFrame, words: DataFrame, total: int, distinct: int, order: int = ORDER) -> TrieFiles:
    """Build the trie level by level from the column ``text``.

    ``words`` are the token counts of the same texts, ``total`` and ``distinct`` their
    sum and number.
    """
    bits = min(16, (max(_FEWEST_PARTS, total // _PART_TOKENS) - 1).bit_length())
    parts = F.lit(1 << bits)
    n_kept, sum_kept = words.where(F.col("n") >= LEAST).agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    size = total + distinct + 1
    rare_types = distinct - n_kept + 1
    files = _share_level(TrieFiles(bits, size, (total - sum_kept + rare_types) / rare_types / size),
                         words.where(F.col("n") >= LEAST).withColumn("part", F.pmod("key", parts).cast("int")), _word_part)
    for level in range(order - 1):
        def find(files: TrieFiles = files) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
            trie = Trie(files)

            def ids_of(hashes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                found = word = trie.word_ids(hashes)
                for below in range(len(trie.levels)):
                    found = trie.follow(below, trie.contexts(found, begins[:-1]), word)[0]
                context = trie.contexts(found, begins[:-1])
                # what occurs often enough ends in a shorter sequence that does, too
                both = (context >= 0) & (found >= 0)
                return context[both], word[both]

            return ids_of

        def build(number: int, rows: pa.Table, files: TrieFiles = files, last: bool = level == order - 2) -> list[np.ndarray]:
            trie = Trie(files)
            below = (trie.words, *trie.levels)[-1]
            context, word, counts = _unpacked(rows["packed"])
            place = np.lexsort((word, context))
            context, word, counts = context[place] >> bits, word[place], counts[place]
            whole = below.counts(np.arange(number, len(below), 1 << bits)) + UNSEEN_WEIGHT
            kept = np.bincount(context, counts, minlength=len(whole))
            pointers = Pointers.pack(np.searchsorted(context, np.arange(len(whole) + 1)))
            # only contexts of a further level need their counts
            return [word.astype(np.min_scalar_type(n_kept)), counts[:0] if last else _narrow(counts), quantise(counts / whole[context]),
                    quantise((whole - kept) / whole), pointers.low, pointers.bits, pointers.ahead]

        files = _share_level(files, count_sequences(texts, find, total, bits), build)
    return files


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score the texts of (doc_id, held_out, text) with a model learnt from ``training``'s texts.

    ``base_score`` is that of single words with one added to each count.  Counts of
    words outside the trie are joined to the texts that hold them.
    """
    words = cut_lineage(count_words(training))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    files = train_trie(training, words, total, distinct)
    size = total + distinct + 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(files)
        for batch in batches:
            for first, hashes, begins in tokens(batch.column(2)):
                word = trie.word_ids(hashes)
                known, starts, stops = word >= 0, begins[:-1], begins[1:]
                base = np.zeros(len(word))
                base[known] = np.log10(trie.words.counts(word[known]) + 1)
                rows = batch.slice(first, len(starts))
                offsets = np.concatenate([[0], np.cumsum(~known)])[begins].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), rows.column(1), pa.array(stops - starts),
                    pa.array(run_sums(known, starts, stops).astype(np.int64)), pa.array(run_sums(base, starts, stops)),
                    pa.array(run_sums(trie.log_probability(word, starts), starts, stops)),
                    pa.ListArray.from_arrays(offsets, hashes[~known].view(np.int64)),
                ], ["doc_id", "held_out", "n_tokens", "n_kept", "kept_score", "score", "others"])

    scored = cut_lineage(documents.select("doc_id", "held_out", "text").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_kept long, kept_score double, score double, "
               "others array<long>").withColumn("_row", F.monotonically_increasing_id()))
    others = (scored.select("_row", F.explode("others").alias("key")).join(words, "key").groupBy("_row")
              .agg(F.count(F.lit(1)).alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_sum")))
    base = F.col("kept_score") + F.coalesce("_sum", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(size)))
    return scored.join(others, "_row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_kept") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model learnt from six sevenths of them; the rest is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(documents, documents.where(~F.col("held_out")))
