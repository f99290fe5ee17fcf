"""Token counts by a public tokenizer, most of them without running it.

Which vocabulary strings the tokenizer turns into one token when they stand
alone is worked out once, before the texts are read.  A piece of text that is
such a string counts as one; only other pieces are merged, each once per batch
of texts.  A text that holds a special token's string goes whole through the
tokenizer, which then gives that string its one special token.

NULL texts are empty and have no tokens.  Repeated rows are counted each.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tessera.llm.bpe import SPLIT_PATTERN, Numbered, text_runs

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
_MOST_PIECES = 1_000_000


def whole_tokens(tokenizer: Tokenizer) -> list[str]:
    """Vocabulary strings that encode, alone, as exactly their own token."""
    ids = sorted(tokenizer.get_vocab().values())
    strings = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return [s for i, s, e in zip(ids, strings, encoded, strict=True) if s and e.ids == [i]]


class TokenCounter:
    """Counts tokens per text; remembers the pieces of earlier texts up to a fixed number."""

    def __init__(self, tokenizer: Tokenizer, whole: list[str]):
        self.tokenizer = tokenizer
        self.whole = set(whole)
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.numbers, self.lengths = Numbered(), np.zeros(0, np.int64)

    def _measure(self, pieces: list[str]) -> np.ndarray:
        lengths = np.ones(len(pieces), np.int64)
        rest = [i for i, piece in enumerate(pieces) if piece not in self.whole]
        merged = self.tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False)
        lengths[rest] = [len(e) for e in merged]
        return lengths

    def count(self, texts: list[str | None]) -> list[int]:
        counts: list[int] = []
        for _, run in text_runs(texts):
            if len(self.numbers) > _MOST_PIECES:
                self.numbers, self.lengths = Numbered(), self.lengths[:0]
            plain = ["" if any(s in text for s in self.specials) else text for text in run]
            which = [np.fromiter(map(self.numbers.__getitem__, self.pattern.findall(text)), np.int64)
                     for text in plain]
            fresh = list(self.numbers)[len(self.lengths):]
            if fresh:
                self.lengths = np.concatenate([self.lengths, self._measure(fresh)])
            counts += [int(self.lengths[w].sum()) if text == kept else
                       len(self.tokenizer.encode(text, add_special_tokens=False).ids)
                       for text, kept, w in zip(run, plain, which, strict=True)]
        return counts


def count_tokens(documents: DataFrame, *, tokenizer_json: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every document."""
    if tokenizer_json is None:
        with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
            tokenizer_json = file.read()
    # a vocabulary has a fixed size, about 2 MB with the list
    shared = documents.sparkSession.sparkContext.broadcast(
        (tokenizer_json, whole_tokens(Tokenizer.from_str(tokenizer_json))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        definition, whole = shared.value
        counter = TokenCounter(Tokenizer.from_str(definition), whole)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            tokens = counter.count(texts)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len((t or "").encode()) for t in texts], pa.int64()),
                pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_()),
            ], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token and byte counts of every document, with a mark on those over 1024 tokens."""
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
