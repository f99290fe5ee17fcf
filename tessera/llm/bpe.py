"""Byte-level BPE: texts to token ids and back, from a file of token ranks.

A text is split by a pattern, and each piece starts as single bytes.  Again and
again the neighbouring pair whose joined bytes have the lowest rank becomes one
token, leftmost first, until no pair has a rank.  A segment tree over the byte
positions of a piece holds the lowest pair rank and its place at the root, so a
merge costs a few updates along the tree instead of a search.  All pieces of a
similar length go through their merges together, one array operation for all.

NULL texts are empty: they have no tokens and decode to no bytes.  Repeated
rows, and texts or single pieces of any length, are handled alike.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
_NO_PAIR = np.int64(1) << 62
_MOST_PIECES = 1_000_000
_TEXTS_CHARS = 1 << 21
_TREE_CELLS = 1 << 17


class Numbered(dict):
    """Numbers keys from 0 in the order they are first asked for."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


def gather_runs(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Concatenate the runs ``which`` of ``flat``, run i being ``lengths[i]`` items from ``starts[i]``."""
    size = lengths[which]
    ends = np.cumsum(size)
    if not len(which) or not ends[-1]:
        return flat[:0]
    return flat[np.repeat(starts[which] - (ends - size), size) + np.arange(ends[-1])]


def text_runs(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Yield (first row, texts) for runs of texts of about two million characters; NULL is empty."""
    first, size, run = 0, 0, []
    for row, text in enumerate(texts):
        run.append(text or "")
        size += len(run[-1])
        if size >= _TEXTS_CHARS:
            yield first, run
            first, size, run = row + 1, 0, []
    if run:
        yield first, run


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from lines of base64 text and number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class ByteBpe:
    """Encoder and decoder for one set of token ranks; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        pairs = {(ranks[token[:cut]] << 32) | ranks[token[cut:]]: rank for token, rank in ranks.items()
                 for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks}
        self._pairs = np.array(sorted(pairs), dtype=np.int64)
        self._pair_ranks = np.array([pairs[k] for k in sorted(pairs)], dtype=np.int64)
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._token_lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self._token_starts = np.cumsum(self._token_lengths) - self._token_lengths

    def _leaf(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, live: np.ndarray, bits: int) -> np.ndarray:
        """Tree values of the pairs ``left``, ``right``: the rank above, the place below."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
        return np.where(live & (self._pairs[at] == key), (self._pair_ranks[at] << bits) | place, _NO_PAIR)

    def _merge(self, pieces: list[bytes], bits: int) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of pieces of 2 to 2**``bits`` bytes, and how many each piece has."""
        width, count = 1 << bits, len(pieces)
        lengths = np.array([len(p) for p in pieces], dtype=np.int64)
        places = np.arange(width)
        filled = places < lengths[:, None]
        # one column more than the width: the neighbour beyond either end
        tokens = np.zeros((count, width + 1), np.int64)
        tokens[:, :width][filled] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.minimum(np.tile(np.arange(1, width + 2), (count, 1)), lengths[:, None])
        after[after == lengths[:, None]] = width
        before = np.tile(np.arange(-1, width), (count, 1))
        alive = np.concatenate([filled, np.zeros((count, 1), bool)], axis=1)
        tree = np.empty((count, 2 * width), np.int64)
        tree[:, width:] = self._leaf(tokens[:, :width], tokens[:, 1:], places, places < lengths[:, None] - 1, bits)
        for level in range(bits - 1, -1, -1):
            low = 1 << level
            tree[:, low:2 * low] = np.minimum(tree[:, 2 * low:4 * low:2], tree[:, 2 * low + 1:4 * low:2])

        def update(rows: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
            node = at + width
            tree[rows, node] = value
            for _ in range(bits):
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.flatnonzero(tree[:, 1] < _NO_PAIR)
        while len(rows):
            best = tree[rows, 1]
            left = best & (width - 1)
            right = after[rows, left]
            behind = after[rows, right]
            tokens[rows, left] = best >> bits
            after[rows, left] = behind
            alive[rows, right] = False
            linked = behind < width
            before[rows[linked], behind[linked]] = left[linked]
            update(rows, right, np.full(len(rows), _NO_PAIR))
            update(rows, left, self._leaf(tokens[rows, left], tokens[rows, behind], left, linked, bits))
            ahead = before[rows, left]
            has = ahead >= 0
            some, ahead, left = rows[has], ahead[has], left[has]
            update(some, ahead, self._leaf(tokens[some, ahead], tokens[some, left], ahead, np.True_, bits))
            rows = rows[tree[rows, 1] < _NO_PAIR]
        return tokens[alive], alive.sum(axis=1)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of ``pieces`` in order, and how many each piece has.

        A piece that is a token is its own id; any other is what its merges give.
        """
        ranks = [self.ranks.get(piece, -1) for piece in pieces]
        own = np.array(ranks, np.int64)
        sizes = np.array([len(piece) for piece in pieces], np.int64)
        order, found, lengths = [np.flatnonzero(own >= 0)], [own[own >= 0]], [np.ones((own >= 0).sum(), np.int64)]
        bits = np.where(own >= 0, -1, np.ceil(np.log2(np.maximum(sizes, 1)))).astype(np.int64)
        for level in np.unique(bits[bits >= 0]):
            members = np.flatnonzero(bits == level)
            step = max(1, _TREE_CELLS >> int(level))
            for first in range(0, len(members), step):
                part = members[first:first + step]
                ids, counts = self._merge([pieces[i] for i in part], int(level))
                order.append(part)
                found.append(ids)
                lengths.append(counts)
        place = np.argsort(np.concatenate(order))
        lengths = np.concatenate(lengths)
        return gather_runs(np.concatenate(found), np.cumsum(lengths) - lengths, lengths, place), lengths[place]

    def encode(self, texts: Iterator[list[str | None]]) -> Iterator[list[np.ndarray]]:
        """Token ids of each text, batch by batch; pieces met before are not merged again."""
        numbers, flat, lengths = Numbered(), np.zeros(0, np.uint32), np.zeros(0, np.int64)
        for batch in texts:
            done: list[np.ndarray] = []
            for _, run in text_runs(batch):
                if len(numbers) > _MOST_PIECES:
                    numbers, flat, lengths = Numbered(), flat[:0], lengths[:0]
                which = [np.fromiter(map(numbers.__getitem__, self.pattern.findall(text)), np.int64) for text in run]
                fresh = [piece.encode("utf-8", "surrogatepass") for piece in list(numbers)[len(lengths):]]
                if fresh:
                    ids, counts = self.encode_pieces(fresh)
                    flat = np.concatenate([flat, ids.astype(np.uint32)])
                    lengths = np.concatenate([lengths, counts])
                starts = np.cumsum(lengths) - lengths
                done += [gather_runs(flat, starts, lengths, w) for w in which]
            yield done

    def decode(self, ids: np.ndarray) -> bytes:
        return gather_runs(self._token_bytes, self._token_starts, self._token_lengths, ids).tobytes()


def load_ranks(tokenizer_dir: str | None = None, name: str = RANK_FILE) -> bytes:
    """The rank file's content, read once by the driver; the folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _map_ids(documents: DataFrame, rank_lines: bytes | None, schema: str,
             columns: Callable[[ByteBpe, pa.RecordBatch, list[np.ndarray]], list[pa.Array]]) -> DataFrame:
    """Encode the texts of (doc_id, text) and make result columns from each batch and its ids."""
    ranks = documents.sparkSession.sparkContext.broadcast(rank_lines or load_ranks())  # one vocabulary, under 1 MB
    names = [part.split()[0] for part in schema.split(", ")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, held = ByteBpe(parse_ranks(ranks.value)), []

        def texts() -> Iterator[list[str | None]]:
            for batch in batches:
                held.append(batch)
                yield batch.column(1).to_pylist()

        for ids in bpe.encode(texts()):
            yield pa.RecordBatch.from_arrays(columns(bpe, held.pop(), ids), names)

    return documents.select("doc_id", "text").mapInArrow(encode, schema)


def encode_texts(documents: DataFrame, rank_lines: bytes | None = None) -> DataFrame:
    """(doc_id, ids, intact): the token ids of every text, and whether they decode to it again."""
    def columns(bpe: ByteBpe, batch: pa.RecordBatch, ids: list[np.ndarray]) -> list[pa.Array]:
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        values = np.concatenate([np.zeros(0, np.uint32), *ids]).astype(np.int32)
        texts = batch.column(1).fill_null("").cast(pa.binary()).to_pylist()
        return [batch.column(0), pa.ListArray.from_arrays(offsets, values),
                pa.array([bpe.decode(x) == text for x, text in zip(ids, texts, strict=True)], pa.bool_())]

    return _map_ids(documents, rank_lines, "doc_id long, ids array<int>, intact boolean", columns)


def token_digests(documents: DataFrame, rank_lines: bytes | None = None) -> DataFrame:
    """Encode every text, decode the ids again, and return one row of digests per document.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded bytes, which are those of the text.
    """
    def columns(bpe: ByteBpe, batch: pa.RecordBatch, ids: list[np.ndarray]) -> list[pa.Array]:
        return [batch.column(0), pa.array([len(x) for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(bpe.decode(x)).hexdigest() for x in ids], pa.string())]

    return _map_ids(documents, rank_lines, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", columns)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded bytes."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
