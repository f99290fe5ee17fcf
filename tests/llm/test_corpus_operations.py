"""Corpus operations against brute force, public tokenizers and round trips, on small made-up texts."""

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from tessera.llm import (
    bpe,
    decontamination,
    fingerprints,
    language_id,
    language_model,
    quality,
    sharding,
    token_counts,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LOWER = {i: i + 32 for i in range(65, 91)}
VOCABULARY = [a + b + c for a in ("ba", "ko", "ri", "tu", "Né") for b in ("la", "mi", "so") for c in ("n", "st", "")]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def made_up_texts():
    """Random prose with copies, near copies, shared lines and odd texts."""
    order = random.Random(5)

    def prose(n):
        return " ".join(order.choice(VOCABULARY) + str(order.randrange(40)) for _ in range(n))

    texts = [prose(order.randrange(5, 90)) for _ in range(60)]
    long = prose(120)
    for i in range(25):  # near copies of one text
        changed = long.split()
        changed[order.randrange(120)] = f"changed{i}"
        texts.append(" ".join(changed))
    texts += [texts[3], texts[3], prose(2), "one", "one", None, "", " \n\t", "!?", "A" * 3000, "é 漢字 x " * 50, prose(6000)]
    shared = prose(15)
    return texts + [prose(10) + "\n" + shared + "\n" + prose(12) for _ in range(6)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i * 3, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture
def stored(spark, documents, tmp_path):
    """The documents as a table folder, with a repeated row and a NULL id."""
    odd = spark.createDataFrame([(0, documents.where("doc_id = 0").first()["text"], "en", "s", 1), (None, "no id", None, None, None)],
                                SCHEMA)
    documents.unionByName(odd).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_fingerprints_and_edited_texts(spark, stored):
    rows = fingerprints.fingerprint_documents(spark, stored).collect()
    table = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{stored}/documents.parquet").collect()]
    ordered = sorted(table, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    expected = []
    for i, (key, text) in enumerate(ordered):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + ordered[(i + 1) % len(ordered)][1][:cut]
        expected.append((key, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in rows) == Counter(expected)
    prints = {}
    for r in rows:
        text = dict(table)[r.doc_id]
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert np.mean([r.near_edited - r.near_next for r in rows if r.n_chars > 300]) > 0.2


def test_close_fingerprints_are_all_found(spark):
    order = random.Random(3)
    values = [order.getrandbits(64) for _ in range(200)]
    values += [v ^ (1 << order.randrange(64)) ^ (1 << order.randrange(64)) ^ (1 << order.randrange(64)) for v in values]
    expected = sum(bin(a ^ b).count("1") <= 3 for i, a in enumerate(values) for b in values[:i] if a != b)
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    assert fingerprints.close_pairs(spark.createDataFrame(signed, "fingerprint long")).count() == expected


def test_language_model_scores(spark, stored):
    rows = language_model.score_documents(spark, stored).collect()
    table = [(r.doc_id, words(r.text) + [None]) for r in spark.read.parquet(f"{stored}/documents.parquet").collect()]
    held = {key: key is not None and zlib.crc32(str(key).encode()) % 7 == 2 for key, _ in table}
    counts = Counter(w for key, tokens in table for w in tokens if not held[key])
    total, size = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    expected = Counter((key, held[key], len(t), sum(counts[w] > 0 for w in t), total,
                        round(sum(log10((counts[w] + 1) / size) for w in t), 5)) for key, t in table)
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5)) for r in rows) == expected
    assert all(r.score < 0 for r in rows)
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def test_language_model_keeps_what_occurs_twice_in_a_large_corpus(spark, documents, texts):
    counted = language_model.count_words(documents)
    total = 10**9  # as if these texts were a small part of many
    files = language_model.train_trie(documents, counted, total, counted.count())
    trie = language_model.Trie(files)
    runs = [words(t) + [None] for t in texts]
    counts = [Counter(tuple(r[i:i + n]) for r in runs for i in range(len(r) - n + 1)) for n in (1, 2, 3)]
    kept = [{k: c for k, c in level.items() if c >= 2} for level in counts]
    assert [len(trie.words), *map(len, trie.levels)] == list(map(len, kept)) and min(map(len, kept)) > 50
    followed = [Counter(), Counter()]
    for level, sums in zip(kept[1:], followed):
        for run, count in level.items():
            sums[run[:-1]] += count

    def expected(run):
        chance = (kept[0][run[-1:]] + 1) / files.size if run[-1:] in kept[0] else files.rare
        for n in (1, 2):
            context = run[-n - 1:-1]
            if len(context) == n and context in kept[n - 1]:
                whole = kept[n - 1][context] + language_model.UNSEEN_WEIGHT
                chance = kept[n].get(run[-n - 1:], 0) / whole + (whole - followed[n - 1][context]) / whole * chance
        return log10(chance)

    for _, hashes, begins in language_model.tokens(pa.array(texts)):
        got = trie.log_probability(trie.word_ids(hashes), begins[:-1])
        assert got == pytest.approx([expected(tuple(r[max(0, i - 2):i + 1])) for r in runs for i in range(len(r))], abs=0.05)


def test_pointers_give_back_what_was_packed():
    values = np.sort(np.random.default_rng(2).integers(0, 100_000, 3000))
    assert (language_model.Pointers.pack(values)[np.arange(3000)] == values).all()


def test_decontamination_finds_every_window(spark, documents, texts, empty):
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    items = {1: " ".join(texts[2].split()[:12]), 2: texts[2], 3: "one", 4: None, 5: "?!", 6: " ".join(texts[5].upper().split()[2:8])}
    windows = {}
    for item, text in items.items():
        w = find((text or "").translate(LOWER))
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(str(item))
    expected = {}
    for i, text in enumerate(texts):
        w, hit, found = find((text or "").translate(LOWER)), set(), set()
        for n in {len(k) for k in windows}:
            for at in range(len(w) - n + 1):
                if tuple(w[at:at + n]) in windows:
                    hit.update(range(at, at + n))
                    found |= windows[tuple(w[at:at + n])]
        expected[i * 3] = (len(w), len(hit), sorted(found))
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = decontamination.find_contamination(documents, benchmark, ["doc_id"]).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got} == expected
    assert decontamination.find_contamination(documents, benchmark.limit(0), ["doc_id"]).where("n_hit > 0").count() == 0
    assert decontamination.drop_contaminated(empty, benchmark).count() == 0


def test_quality_learns_from_labels():
    order = random.Random(4)
    good = [" ".join(order.choice(VOCABULARY) for _ in range(60)) + "." for _ in range(120)]
    bad = [t.replace(" ", "%% ") if i % 2 else " ".join([t.split()[0]] * 60) for i, t in enumerate(good)]
    model = quality.train_quality_model(good[:80] + bad[:80], [1] * 80 + [0] * 80)
    scores = quality.score_quality(model, pa.array(good[80:] + bad[80:] + [None, "", "x"]))
    assert (scores[:40] > 0.5).mean() > 0.9 and (scores[40:80] < 0.5).mean() > 0.9
    assert scores[80] == scores[81] and ((0 <= scores) & (scores <= 1)).all()
    assert quality.score_quality(quality.train_quality_model([], []), pa.array(["x"]))[0] == pytest.approx(0.5, abs=0.05)


def test_languages_are_told_apart(spark, empty):
    parts = {"en": ["the", "ing", "th", "ough", "with"], "de": ["sch", "ung", "der", "ein", "keit"],
             "fr": ["eau", "les", "oi", "que", "ment"], "es": ["ción", "los", "ñe", "ll", "que"]}
    order = random.Random(6)
    rows = [(i, " ".join("".join(order.choices(parts[lang], k=2)) for _ in range(40)), lang)
            for i, lang in enumerate(list(parts) * 40)]
    model = language_id.train_language_model([r[1] for r in rows[:100]], [r[2] for r in rows[:100]])
    got, scores = language_id.predict_languages(model, pa.array([r[1] for r in rows[100:]] + [None, "", "12 ?! — 3"]))
    assert np.mean([a == r[2] for a, r in zip(got, rows[100:])]) > 0.95
    assert got[-3:] == ["und"] * 3 and (scores[-3:] == 0).all() and ((0 <= scores) & (scores <= 1)).all()
    assert language_id.keep_known_languages(empty).count() == 0


def test_language_scores_need_little_memory():
    model = language_id.train_language_model(["the cat and the dog", "der Hund und die Katze", "le chat et le chien"] * 4, ["en", "de", "fr"] * 4)
    short, long = "the cat sat on the mat and looked at the dog ", "der Hund sah die Katze und lief weiter "
    column = pa.array([short * 20] * 4000 + [long * 60_000])
    tracemalloc.start()
    languages, scores = language_id.predict_languages(model, column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert languages == ["en"] * 4000 + ["de"] and scores.min() > 0
    assert peak < 60_000_000


def test_byte_pairs_match_the_public_encoder(documents, texts):
    ranks = bpe.parse_ranks(bpe.load_ranks())
    encoder = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.encode_texts(documents).collect()
    assert len(rows) == len(texts) and all(r.intact for r in rows)
    assert {r.doc_id: r.ids for r in rows} == {i * 3: encoder.encode_ordinary(t or "") for i, t in enumerate(texts)}


def test_token_counts_match_the_public_tokenizer(tmp_path, texts):
    import os
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE))
    odd = [*texts, "a<|endoftext|> b", "<|endoftext|>" * 2, "I'll we\x1c've"]
    counter = token_counts.TokenCounter(tokenizer, token_counts.whole_tokens(tokenizer))
    assert counter.count(odd) == [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in odd]


def test_shards_grow_only_into_the_new_one(spark, stored):
    rows = sharding.shard_documents(spark, stored).toPandas()
    assert len(rows) == spark.read.parquet(f"{stored}/documents.parquet").count()
    assert ((rows.grown_shard == rows.shard) | (rows.grown_shard == 8)).all()
    for _, group in rows.groupby("shard"):
        assert sorted(group.slot) == list(range(len(group)))
    many = spark.range(8000).select(sharding.jump_shard("id", 100).alias("s")).groupBy("s").count().toPandas()["count"]
    assert len(many) == 100 and many.min() > 40 and many.max() < 130
