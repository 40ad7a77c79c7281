"""Large ids stay exact beside rows without one, on rows made up for the test."""

from __future__ import annotations

from ridelake.llm.language import identify_languages, learn_profiles
from ridelake.llm.licenses import find_licenses
from ridelake.llm.page_text import extract_pages
from ridelake.llm.quality import score_quality
from ridelake.llm.vectors import linked_vectors

IDS = [2**60 + 1, None, 2**60 + 2, 2**60 + 3]


def _ids(df, name="doc_id"):
    return sorted((r[name] for r in df.select(name).collect()), key=lambda i: (i is None, i))


def test_ids_beside_a_missing_one(spark):
    expected = sorted(IDS, key=lambda i: (i is None, i or 0))
    text = "Permission is granted under the MIT License. SPDX. Licensed under the Apache License, Version 2.0 (the License)"
    docs = spark.createDataFrame([(i, text, "en", "web", len(text)) for i in IDS], "doc_id long, text string, lang string, source string, n_chars long").coalesce(1)
    assert _ids(identify_languages(docs, learn_profiles(docs))) == expected
    found = find_licenses(docs, {"Some": "Licensed under the Apache License, Version 2.0 (the License)"})
    assert _ids(found) == expected
    labels = spark.createDataFrame([(IDS[0], 1), (IDS[2], 0)], "doc_id long, quality int")
    assert _ids(score_quality(docs, labels)) == expected


def test_page_and_vector_ids_beside_a_missing_one(spark):
    expected = sorted(IDS, key=lambda i: (i is None, i or 0))
    pages = [(i, "http://example.org/a", f"<html><body><article><p>Page number {n}</p></article></body></html>") for n, i in enumerate(IDS)]
    extracted = extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1))
    assert _ids(extracted, "page_id") == expected
    assert {r["page_id"]: r["text"] for r in extracted.collect()} == {i: f"Page number {n}" for n, i in enumerate(IDS)}
    rows = spark.createDataFrame([(i, [1.0, 2.0, 3.0 + n / 100]) for n, i in enumerate(IDS)], "vec_id long, embedding array<double>").coalesce(1)
    linked = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in linked_vectors(rows).collect()}
    assert linked == {IDS[0]: (2, IDS[0], True), None: (0, None, True), IDS[2]: (2, IDS[0], False), IDS[3]: (2, IDS[0], False)}
