"""Language identification in two steps: the family first, then the language within it.

Linear support vector machines over hashed character n-grams do both steps.  One
machine per family tells it from all others; within a family one machine for each
pair of languages votes.  They learn from at most ``per_language`` labelled texts
of each language and are then a table of fixed size that every task gets.

The prediction is ``und`` with score 0 for a text that is NULL or has no letter,
and for every text if there is nothing to learn from.  Rows without a language or
an id are predicted but not learnt from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.grams import gram_buckets, run_sums, sample_ids
from tessera.llm.textbytes import ASCII_LOWER, text_chunks

UNDETERMINED = "und"
PER_LANGUAGE = 200
_BITS = 12
_WIDTHS = (1, 2, 3, 4)
# grams whose weights are looked up at a time; each takes a number per machine
_PIECE = 1 << 17

# language codes by family; a language that is not listed is a family of its own
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is"),
    "romance": ("fr", "es", "pt", "it", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
    "indic": ("hi", "bn", "mr", "ur", "ne"),
    "turkic": ("tr", "az", "kk", "uz"),
}

# bytes other than letters end a word; runs of them are not told apart
_LETTERS = ASCII_LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


@dataclass
class LanguageModel:
    languages: list[str]
    families: list[list[int]]
    pairs: list[tuple[int, int]]
    table: np.ndarray  # width x bucket x machine
    bias: np.ndarray


def _frequencies(text: str) -> np.ndarray:
    """Share of each bucket among a text's grams, width by width."""
    data = _LETTERS[np.frombuffer(text.encode(), np.uint8)]
    shares = np.zeros((len(_WIDTHS), 1 << _BITS), np.float32)
    for width, buckets in gram_buckets(data, _WIDTHS, _BITS):
        shares[width - 1] = np.bincount(buckets, minlength=1 << _BITS) / len(buckets)
    return shares.ravel()


def _train_machine(rows: np.ndarray, sign: np.ndarray, epochs: int = 10) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine, by stochastic subgradient steps."""
    weight, bias, decay, step = np.zeros(rows.shape[1], np.float32), 0.0, 1e-3, 0
    order = np.random.default_rng(7)
    balance = np.where(sign > 0, 0.5 / max((sign > 0).mean(), 1e-9), 0.5 / max((sign < 0).mean(), 1e-9))
    for _ in range(epochs):
        for batch in np.array_split(order.permutation(len(rows)), max(1, len(rows) // 32)):
            step += 1
            rate = 1 / (decay * (step + 100))
            missed = batch[sign[batch] * (rows[batch] @ weight + bias) < 1]
            pull = (balance[missed] * sign[missed] / len(batch)).astype(np.float32)
            weight = weight * np.float32(1 - rate * decay) + np.float32(rate) * (pull @ rows[missed])
            bias += 0.1 * pull.sum()
    return weight, bias


def train_language_model(texts: list[str], languages: list[str]) -> LanguageModel:
    """Learn from labelled texts; they are few and held in memory."""
    names = sorted(set(languages))
    family_of = {code: family for family, codes in FAMILIES.items() for code in codes}
    grouped: dict[str, list[int]] = {}
    for i, name in enumerate(names):
        grouped.setdefault(family_of.get(name, name), []).append(i)
    families = [grouped[f] for f in sorted(grouped)]
    label = np.array([names.index(x) for x in languages])
    pairs = [pair for family in families for pair in combinations(family, 2)]
    rows = np.stack([_frequencies(t) for t in texts]) if texts else np.zeros((0, len(_WIDTHS) << _BITS), np.float32)
    scale = 1 / np.sqrt(rows.mean(axis=0) + 1e-5) if len(rows) else np.ones(rows.shape[1])
    rows = rows * scale.astype(np.float32)
    machines = [_train_machine(rows, np.where(np.isin(label, family), 1.0, -1.0)) for family in families
                if len(families) > 1]
    for a, b in pairs:
        chosen = (label == a) | (label == b)
        machines.append(_train_machine(rows[chosen], np.where(label[chosen] == a, 1.0, -1.0)))
    table = np.array([w * scale for w, _ in machines], np.float32).reshape(len(machines), len(_WIDTHS), 1 << _BITS)
    return LanguageModel(names, families, pairs, np.ascontiguousarray(table.transpose(1, 2, 0)),
                         np.array([b for _, b in machines]))


def _has_letter(text: bytes) -> bool:
    return any(c.isalpha() for c in text.decode("utf-8", "replace"))


def _weight_sums(table: np.ndarray, buckets: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Sum of the table rows of ``buckets[start:stop]`` for each ascending, disjoint pair, in bounded memory."""
    sums = np.zeros((len(starts), table.shape[1]))
    for begin in range(0, len(buckets), _PIECE):
        piece = table[buckets[begin:begin + _PIECE]]
        sums += run_sums(piece, np.clip(starts - begin, 0, len(piece)), np.clip(stops - begin, 0, len(piece)))
    return sums


def predict_languages(model: LanguageModel, column: pa.Array) -> tuple[list[str], np.ndarray]:
    """The language and score, 0 to 1, of each text."""
    predicted: list[str] = []
    scores: list[np.ndarray] = []
    for _, data, offsets in text_chunks(column, _PIECE):
        count = len(offsets) - 1
        ascii_letter = run_sums((_LETTERS[data] != 32) & (data < 128), offsets[:-1], offsets[1:]) > 0
        known = np.array([found or _has_letter(data[offsets[i]:offsets[i + 1]].tobytes())
                          for i, found in enumerate(ascii_letter)], bool)
        if not model.languages:
            known[:] = False
        margin = np.tile(model.bias, (count, 1)).astype(float)
        if model.table.shape[2]:
            for width, buckets in gram_buckets(_LETTERS[data], _WIDTHS, _BITS):
                stops = np.maximum(offsets[1:] - width + 1, offsets[:-1])
                sums = _weight_sums(model.table[width - 1], buckets, offsets[:-1], stops)
                margin += sums / np.maximum(stops - offsets[:-1], 1)[:, None]
        sure = 1 / (1 + np.exp(-3 * np.clip(margin, -10, 10)))
        split = len(model.families) if len(model.families) > 1 else 0
        score = np.zeros((count, max(1, len(model.languages))))
        for f, family in enumerate(model.families):
            votes = np.zeros((count, len(model.languages)))
            for p, (a, b) in enumerate(model.pairs):
                if a in family:
                    votes[:, a] += sure[:, split + p]
                    votes[:, b] += 1 - sure[:, split + p]
            for language in family:
                within = votes[:, language] / (len(family) - 1) if len(family) > 1 else 1.0
                score[:, language] = within
            if split:
                best = sure[:, :split].argmax(axis=1) == f
                score[:, family] *= np.where(best, sure[:, f], 0)[:, None]
        top = score.argmax(axis=1)
        predicted += [model.languages[t] if k else UNDETERMINED for t, k in zip(top, known, strict=True)]
        scores.append(np.where(known, score[np.arange(count), top], 0.0))
    return predicted, np.concatenate([np.zeros(0), *scores])


def fit_language_model(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Train on at most ``per_language`` rows of each value of ``lang``."""
    labelled = labelled.where("doc_id IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL")
    chosen = sample_ids(labelled, "doc_id", "lang", per_language)
    rows = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]) \
        .dropDuplicates(["doc_id", "lang"]).orderBy("doc_id", "lang").select("text", "lang").collect()
    return train_language_model([r["text"] for r in rows], [r["lang"] for r in rows])


def add_language(documents: DataFrame, model: LanguageModel, predicted: str = "lang_pred",
                 score: str = "score") -> DataFrame:
    """``documents`` with the predicted language of ``text`` and its score."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a table of fixed size for each pair of languages
    columns = documents.columns

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = predict_languages(shared.value, batch.column(columns.index("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()),
                                              pa.array(scores, pa.float64())], [*columns, predicted, score])

    schema = T.StructType([*documents.schema.fields, T.StructField(predicted, T.StringType()),
                           T.StructField(score, T.DoubleType())])
    return documents.mapInArrow(predict, schema)


def keep_known_languages(documents: DataFrame) -> DataFrame:
    """``documents`` without those that hold no letter; a missing ``lang`` is filled in.

    A text in a language that no label names gets the closest one and stays.  Where nothing is labelled
    there is no language to tell, so all texts with letters stay and ``lang`` stays missing.
    """
    model = fit_language_model(documents)
    if not model.languages:
        return documents.where(F.regexp_like("text", F.lit(r"\p{L}")))
    # all columns go into one, so none can clash with those added here
    whole = F.struct(*documents.columns).alias("document")
    predicted = add_language(documents.select(whole, "text"), model).where(F.col("lang_pred") != UNDETERMINED)
    return predicted.select(*[(F.coalesce("document.lang", "lang_pred") if name == "lang" else F.col("document")[name]).alias(name)
                              for name in documents.columns])


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them; the rest is marked as held out."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_language_model(documents.where(_fold(5) != 0))
    held_out = F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out")
    return add_language(documents.select("doc_id", held_out, "text"), model).drop("text")
