"""Periodic runs, vector codes and page texts against brute force, on small made-up rows."""

import hashlib
import random

import numpy as np
import pytest

from tessera.llm import page_text, periodic_runs, vector_codes


def plain_runs(words):
    """Every distance and every stretch, smallest period first."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - q:
            end = at
            while end < len(words) - q and words[end] == words[end + q]:
                end += 1
            if end - at + q >= max(12, 2 * q):
                found.setdefault((at, end - at + q), q)
            at = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_all_runs_are_found():
    order = random.Random(2)
    for _ in range(1500):
        letters = order.randrange(1, 5)
        some = [order.randrange(letters) for _ in range(order.randrange(60))]
        root = [order.randrange(letters) for _ in range(order.randrange(1, 30))]
        words = order.choice([some, some + root * order.randrange(6) + some, root * 3 + root[::-1] * 3, some * 2 + some[::-1] + some])
        assert [tuple(r) for r in periodic_runs.word_runs(np.array(words, np.int64)).tolist()] == plain_runs(words)


def test_runs_of_documents(spark, tmp_path):
    order = random.Random(3)
    texts = [None, "", " \n", "one", "a b " * 40, "x " * 30_000, " ".join(str(order.randrange(9000)) for _ in range(30_000)),
             "Start " + "the same five words again ! " * 9 + "end", "A a " * 5, "one line of a song and the next\n" * 3]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(4, texts[4], "again"), (None, "u v w " * 4, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.summarise_runs(table).collect()
    assert len(found) == len(rows)
    for r in found:
        words = ("u v w " * 4 if r.doc_id is None else texts[r.doc_id] or "").encode().split()
        runs = [(0, 30_000, 1)] if r.doc_id == 5 else [] if r.doc_id == 6 else plain_runs(words)
        kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]
        longest = max(runs, key=lambda run: (run[1], -run[0], -run[2]), default=(None,) * 3)
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *longest)
        assert r.exponent_milli == (1000 * r.length // r.period if runs else None)
        assert r.collapsed_sha256 == hashlib.sha256(b" ".join(kept)).hexdigest()
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()
    assert periodic_runs.summarise_runs(table.limit(0)).count() == 0


def plain_codes(vectors, parts, entries, rounds):
    books = vectors[:entries].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        distance = ((vectors[:, :, None] - books[None]) ** 2).sum(axis=-1)
        codes = distance.argmin(axis=2)
        for part in range(parts if left else 0):
            for entry in set(codes[:, part]):
                books[part, entry] = vectors[codes[:, part] == entry, part].sum(axis=0) // (codes[:, part] == entry).sum()
    return books, codes, distance.min(axis=2).sum(axis=1)


@pytest.mark.parametrize("copies", [0, 700])
def test_vector_codes_equal_plain_rounds(spark, copies):
    order = np.random.default_rng(copies)
    places = order.normal(size=(12, 6))
    rows = [(i, (places[order.integers(12)] + order.normal(size=6) * 0.2).tolist(), None if i % 3 else i % 2) for i in range(900)]
    rows += [(1000 + i, rows[5][1], 7) for i in range(copies)]  # one vector many times
    odd = [(3, [1.0], 1), (-1, None, 1), (-2, [], 1), (-3, [1.0, None, 2.0, 3.0, 4.0, 5.0], 1), (-4, [float("nan")] * 6, 1), (-5, [float("inf")] * 6, 1), (9999, [1.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(3)
    codes = vector_codes.encode_vectors(table, parts=3, entries=5, rounds=4)
    whole = np.floor(np.array([r[1] for r in rows]) * 4096).astype(np.int64).reshape(len(rows), 3, 2)
    books, expected, errors = plain_codes(whole, 3, 5, 4)
    assert (codes.codebooks == books).all()
    found = {r.id: (r.code, r.error, r.label) for r in codes.rows.collect()}
    assert found == {r[0]: (c.tolist(), e, r[2]) for r, c, e in zip(rows, expected, errors)}


def test_balls_are_owned_whole_and_empty_tables_have_no_codes(spark, tmp_path):
    order = np.random.default_rng(1)
    centres = order.integers(-4000, 4000, (6, 4))
    points = centres[order.integers(6, size=3000)] + order.integers(-90, 90, (3000, 4))
    tree = vector_codes.BallTree.build(points)
    owned, places, _ = tree.assign(centres)
    assert sum((tree.last[balls] - tree.first[balls]).sum() for balls, _ in owned) + len(places) == 3000
    assert len(places) < 300
    spark.createDataFrame([(1, None, 2)], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.compress_embeddings(spark, str(tmp_path)).count() == 0


def test_label_errors_are_summed_with_missing_labels_together(spark, tmp_path):
    rows = [(i, [float(i * i % 7)] * 8, [None, 1, 2][i % 3]) for i in range(40)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes.compress_embeddings(spark, str(tmp_path)).collect()
    for r in found:
        assert r.label_error == sum(o.error for o in found if (o.vec_id - r.vec_id) % 3 == 0)
        assert len(r.code) == 16
    assert len({r.codebooks_sha256 for r in found}) == 1


# Made-up pages of one site: its parts carry no telling names, so only their repetition shows what they are.
SITE = """<html><body><div class="x1"><ul><li>Home</li><li>About us</li></ul></div>
<div class="x2"><h2>Story {0}</h2><p>Words of story {0} &amp; more
 of&nbsp;it.<p>It <b>ends</b> here:<br>{0}.</p><p>All stories quote this.</p></div><div class="x3">Follow our daily letter</div></body></html>"""


def test_what_a_site_repeats_is_removed(spark):
    pages = [(i, f"https://a.example.org/{i}", SITE.format(i)) for i in range(6)]
    pages += [(10 + i, "http://b.example.org:80/x", SITE.format(77)) for i in range(6)]  # copies of one page
    found = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(6):
        assert found[i] == f"Story {i}\nWords of story {i} & more of it.\nIt ends here: {i}."
    assert found[10].startswith("Home\nAbout us\nStory 77") and found[10].endswith("Follow our daily letter")


def test_articles_keep_what_they_share(spark):
    page = ("<title>t</title><nav>Menu {0}</nav><header>Site</header><article><header><h1>Title {0}</h1></header><p>A shared passage.</p>"
            "<div class='zz'>Buy our book</div><p>Own words {0}</p><section id='comments'><p>First!</p></section></article>"
            "<article class='comment'>A longer comment by a reader of this page</article><script>var a = '<p>no</p>'</script><footer>{0}")
    pages = [(i, f"//c.example.org/{i}", page.format(i)) for i in range(5)]
    odd = [(20, None, None), (21, "x", ""), (22, "x", "plain text < 5 & more"), (23, "x", "<!-- open"), (24, "x", "<p>" * 3000 + "deep" + "<div>" * 3000),
           (25, "x", "<article><p>only " + "word " * 200_000 + "<script>cut")]
    table = spark.createDataFrame([(*r, "extra") for r in pages + odd + pages[:1]], "page_id long, url string, html string, text string")
    rows = page_text.extract_main_text(table).collect()
    found = {r.page_id: r.text for r in rows}
    assert len(rows) == len(found) + 1
    assert [found[i] for i in range(5)] == [f"Title {i}\nA shared passage.\nOwn words {i}" for i in range(5)]
    assert [found[i] for i in range(20, 25)] == ["", "", "plain text < 5 & more", "", "deep"] and len(found[25]) == 1_000_004
    assert page_text.extract_main_text(table.limit(0)).count() == 0
