"""Page text, vectors and personal data against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import random
import time

import numpy as np

from ridelake.llm.page_text import extract_pages, extract_text
from ridelake.llm.personal_data import personal_spans
from ridelake.llm.vectors import linked_vectors


def test_pages_keep_the_article_alone(spark):
    article = "<article><header><h1>A &amp; B</h1></header><p>First  line<br>second <b>bold</b></p><div class='ad'>Buy</div><section id=comments>Me too</section></article>"
    plain = "<div id='menu'><a>Home</a></div><div class=body><p>Text {0} of the page, long enough.</p></div><div class='sidebar'>More</div>"
    rows = [(1, "http://a.org/1", f"<html><body><nav>x</nav>{article}<footer>f</footer></body>"), (2, None, None), (3, "not a url", ""), (4, "http://a.org/1", "<p>open < 5")]
    rows += [(10 + i, f"http://b.org/{i}", f"<html><body>{plain.format(i)}</body></html>") for i in range(3)]
    got = {r["page_id"]: r["text"] for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == "A & B\nFirst line\nsecond bold" and got[2] == "" and got[3] == "" and got[4] == "open < 5"
    assert got[11] == "Text 1 of the page, long enough."


def test_pages_whose_names_mention_other_parts_keep_their_article(spark):
    pages = [
        "<html><body class='has-sidebar'><nav>x</nav><div class='text'><p>The text.</p></div></body></html>",
        "<html><body><nav>x</nav><article class='post comments-open'><p>The text.</p></article></body></html>",
    ]
    rows = [(i, f"http://{i}.org/", page) for i, page in enumerate(pages)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r["text"] for r in found] == ["The text."] * 2


def test_names_count_as_a_whole_and_broken_tags_stay_out_of_the_text():
    # pages made up for the test, some of them broken
    pages = {
        "<div class='layout with-sidebar'><article><p>The text.</p></article></div>": "The text.",
        "<article><p>a</p><section id='search-algorithms'>b</section><div class='share-prices'>c</div></article>": "a\nb\nc",
        "<article><p>a</p><div class='responses'>Me too</div><div class='post reader-comments'>And me</div></article>": "a",
        "<article><p class='x>a</p><p>b <a title='1 < 2'>c</a></p></article>": "a\nb c",
    }
    assert [extract_text(page) for page in pages] == list(pages.values())
    for broken in ("<a ", "<a '", "</", "<!"):
        start = time.monotonic()
        extract_text(broken * 200_000)
        assert time.monotonic() - start < 20


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((60, 16))
    vectors = np.repeat(centres, 5, axis=0) + rng.standard_normal((300, 16)) * rng.choice([0.05, 0.25], (300, 1))
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [], [1e300] * 16]
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), *odd])]
    got = {r["vec_id"]: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in range(300)])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(300, 307))


def test_vectors_with_a_common_direction_are_found(spark):
    rng = np.random.default_rng(6)
    # pairs at a cosine of 0.91 whose vectors have one of 0.7 with all others
    shared, first, other = np.eye(66)[0], rng.standard_normal((2000, 66)), rng.standard_normal((2000, 66))
    first[:, 0] = other[:, 0] = 0
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= first * (first * other).sum(axis=1, keepdims=True)
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    second = 0.7 * first + 0.51**0.5 * other
    vectors = 0.7**0.5 * shared + 0.3**0.5 * np.concatenate([first, second])
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    links = (vectors @ vectors.T >= 0.9).sum() - len(vectors)
    assert links >= 4000 and linked_vectors(rows).agg({"n_links": "sum"}).first()[0] >= 0.95 * links


def test_spans_count_characters_and_skip_invalid_matches(spark):
    # invented addresses and numbers
    text = "é a@b.example, 1.2.3.4 and 999.1.1.1; +1 (222) 555-0100 or 4111 1111 1111 1111 not 4111 1111 1111 1112"
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "1 " * 20000), (5, "x" * 50000)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in personal_spans(docs).collect()}
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in got[1]["base"]] == [
        ("email", "a@b.example"), ("ip", "1.2.3.4"), ("phone", "+1 (222) 555-0100"), ("card", "4111 1111 1111 1111"),
    ]
    assert all(got[i]["base"] == [] and got[i]["added"] == [] for i in (2, 3, 4, 5))
    rng = random.Random(0)
    secrets = [(i, f'some words token = "{rng.randbytes(20).hex()}" more') for i in range(30)]
    added = personal_spans(spark.createDataFrame(secrets, "doc_id long, text string")).collect()
    assert all([s["kind"] for s in r["added"]] == ["secret"] for r in added)
