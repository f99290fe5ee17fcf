"""Text quality by supervised subword embeddings.

Every word, pair of words and character n-gram of a text has a learnt vector,
found by hash; a word that follows itself counts as one and the same pair,
whatever the word.  A text is the average of its vectors, and a softmax layer turns
that into the probability of label 1.  Training takes stochastic gradient steps
over at most ``per_label`` texts of each label.  As the output is linear in the
average, each bucket's share in it is worked out once after training, so scoring
reads one number for each gram.

An empty or NULL text gets the score of the bias alone.  Without training rows
every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.grams import gram_buckets, run_sums, sample_ids
from tessera.llm.textbytes import text_chunks, word_hashes

PER_LABEL = 2000
_BITS = 18
_WIDTHS = (3, 4, 5)
_SIZE = 8


@dataclass
class QualityModel:
    share: np.ndarray  # by bucket: first the words, then the character n-grams
    bias: float


def _word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and of all pairs of neighbours, and each text's first word."""
    words, first = word_hashes(data, offsets)
    pairs = np.where(words[:-1] == words[1:], np.uint64(1), words[:-1] * np.uint64(3) + words[1:])
    shift = np.uint64(64 - _BITS)
    return words >> shift, (pairs * np.uint64(0x9E3779B97F4A7C15)) >> shift, first


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text and the weight of each in the average."""
    data = np.frombuffer(text.encode(), np.uint8)
    words, pairs, _ = _word_buckets(data, np.array([0, len(data)]))
    grams = [b + np.uint32(1 << _BITS) for _, b in gram_buckets(data, _WIDTHS, _BITS)]
    buckets = np.concatenate([words.astype(np.int64), pairs.astype(np.int64), *grams]).astype(np.int64)
    found, counts = np.unique(buckets, return_counts=True)
    return found, (counts / max(len(buckets), 1)).astype(np.float32)


def train_quality_model(texts: list[str], labels: list[int], epochs: int = 4, rate: float = 0.5) -> QualityModel:
    """Learn bucket vectors and the softmax layer from labelled texts held in memory."""
    order = np.random.default_rng(11)
    vectors = order.uniform(-1 / _SIZE, 1 / _SIZE, (2 << _BITS, _SIZE)).astype(np.float32)
    layer, bias = np.zeros((2, _SIZE), np.float32), np.zeros(2, np.float32)
    rows = [_features(t) for t in texts]
    steps = max(1, epochs * len(rows))
    for step, row in enumerate(i for _ in range(epochs) for i in order.permutation(len(rows))):
        buckets, weights = rows[row]
        average = weights @ vectors[buckets]
        logits = layer @ average + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[row]] -= 1
        pace = np.float32(rate * (1 - step / steps))
        # an average over thousands of buckets moves little, so its vectors take larger steps
        back = layer.T @ error
        vectors[buckets] -= pace * 50 * np.outer(weights, back)
        layer -= pace * np.outer(error, average)
        bias -= pace * 0.1 * error
    return QualityModel(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]))


def score_quality(model: QualityModel, column: pa.Array) -> np.ndarray:
    """Probability of label 1 for each text."""
    scores = [np.zeros(0)]
    words_share, grams_share = model.share[:1 << _BITS], model.share[1 << _BITS:]
    for _, data, offsets in text_chunks(column):
        starts, sizes = offsets[:-1], np.diff(offsets)
        words, pairs, first = _word_buckets(data, offsets)
        many = np.diff(first)
        total = run_sums(words_share[words], first[:-1], first[1:])
        total += run_sums(words_share[pairs], first[:-1], np.maximum(first[1:] - 1, first[:-1]))
        count = many + np.maximum(many - 1, 0)
        for width, buckets in gram_buckets(data, _WIDTHS, _BITS):
            stops = np.maximum(offsets[1:] - width + 1, starts)
            total += run_sums(grams_share[buckets], starts, stops)
        for width in _WIDTHS:
            count = count + np.maximum(sizes - width + 1, 0)
        logit = total / np.maximum(count, 1) + model.bias
        scores.append(1 / (1 + np.exp(-np.clip(logit, -30, 30))))
    return np.concatenate(scores)


def fit_quality_model(documents: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> QualityModel:
    """Train on at most ``per_label`` documents of each quality label."""
    known = labels.select("doc_id", "quality").where("doc_id IS NOT NULL AND quality IN (0, 1)")
    chosen = F.broadcast(sample_ids(known, "doc_id", "quality", per_label))
    rows = (documents.select("doc_id", "text").where("text IS NOT NULL").join(chosen, "doc_id")
            .dropDuplicates(["doc_id", "quality"]).orderBy("doc_id", "quality").collect())
    return train_quality_model([r["text"] for r in rows], [int(r["quality"]) for r in rows])


def add_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``held_out``, the quality score of ``text`` and the predicted label."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # 2 MB, whatever the corpus

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_quality(shared.value, batch.column(2))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores, pa.float64()),
                                              pa.array((scores >= 0.5).astype(np.int32))],
                                             ["doc_id", "held_out", "score", "predicted"])

    return documents.select("doc_id", "held_out", "text").mapInArrow(
        score, "doc_id long, held_out boolean, score double, predicted int")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two thirds of the labels; the rest is held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    model = fit_quality_model(documents, labels.where(fold != 1))
    return add_quality(documents.withColumn("held_out", F.coalesce(fold == 1, F.lit(False))), model)
