"""Operators on documents against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from ridelake.llm.contamination import contaminated_documents, proximity_matches, token_postings
from ridelake.llm.language import identify_languages, keep_identified, learn_profiles
from ridelake.llm.licenses import common_templates, find_licenses
from ridelake.llm.lines import dedupe_lines, drop_repeated_lines
from ridelake.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from ridelake.llm.quality import score_quality
from ridelake.llm.sentencepiece_codec import SPACE, build_tokenizer, encode_documents, parse_model

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, class_id long"


def _docs(spark, texts, lang=None):
    """Documents with every column NULL somewhere, and a column that operators name too."""
    rows = [(i, t, lang[i] if lang else None, None if i % 3 else "s", None if t is None else len(t), 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _words(rng, n):
    return [rng.choice("abcdefgh") + rng.choice("klmnop") + str(rng.randrange(90)) for _ in range(n)]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", "!!", "one two", "one two", "one two three"]
    for _ in range(12):
        base = _words(rng, 120)
        texts += [" ".join(base), " ".join(base), " ".join([*base[:60], "changed", *base[61:]]), " ".join(base[:60] + _words(rng, 60))]
    docs = _docs(spark, texts)
    found = {r["doc_id"]: r for r in near_duplicate_classes(docs).collect()}
    bags = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := re.findall(r"\w+", t or "")) else set() for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if bags[i] and bags[j] and len(bags[i] & bags[j]) >= 0.8 * len(bags[i] | bags[j]):
                root = [root[j] if r == root[i] else r for r in root] if root[j] < root[i] else [root[i] if r == root[j] else r for r in root]
    assert {i: r["class_id"] for i, r in found.items()} == dict(enumerate(root))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(root))


def test_lines_match_a_plain_pass(spark):
    rng = random.Random(5)
    pool = [" ".join(_words(rng, rng.choice((1, 3, 8, 9, 16, 17, 30)))) for _ in range(40)]
    texts = [None, "", "a\n\na", "a", "b", "Subscribe to our newsletter today!", "Subscribe to our newsletter today\nÉtés à la mer\nÉtés a la mer"]
    for _ in range(60):
        lines = []
        for line in rng.sample(pool, 3):
            words = line.split(" ")
            at = rng.randrange(len(words))
            lines.append(" ".join(rng.choice(([*words[:at], "new", *words[at + 1 :]], [*words[:at], "more", *words[at:]], words[:at] + words[at + 1 :], words))))
        texts.append("\n".join(lines))
    seen, expected = [], []

    def one_apart(a, b):
        if (len(a) < 8) != (len(b) < 8):
            return False
        if len(a) < 8:
            a, b = " ".join(a), " ".join(b)
        if len(a) > len(b):
            a, b = b, a
        if len(a) < 8 or len(b) - len(a) > 1:
            return False
        i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a[i + (len(a) == len(b)) :] == b[i + 1 :]

    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            words = line.split(" ")
            if not line or not any(words == other or one_apart(words, other) for other in seen):
                kept.append(line)
            if line:
                seen.append(words)
        expected.append(None if text is None else "\n".join(kept))
    assert expected[4:7] == ["b", texts[5], "Étés à la mer"]
    got = {r["doc_id"]: r for r in dedupe_lines(_docs(spark, texts)).collect()}
    assert [got[i]["text"] for i in range(len(texts))] == expected
    assert 3 not in {r["doc_id"] for r in drop_repeated_lines(_docs(spark, texts)).collect()}


def test_documents_without_an_id_keep_their_text(spark):
    rows = [(None, "shared line\nonly here", "en"), (None, "another text", "en"), (None, None, None), (5, "shared line\nmore", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    expected = {(None, "only here"), (None, "another text"), (5, "shared line\nmore")}
    assert {(r["doc_id"], r["text"]) for r in dedupe_lines(docs).collect()} == expected | {(None, None)}
    identified = keep_identified(docs)
    assert identified.columns == docs.columns and identified.count() == 3
    assert {(r["doc_id"], r["text"]) for r in drop_repeated_lines(identified).collect()} == expected


def test_passages_match_a_plain_search(spark):
    rng = random.Random(8)
    items = [" ".join(_words(rng, n)) for n in (4, 10, 25)] + [None, "--"]
    texts = [None, "", items[2].upper(), " ".join(_words(rng, 30)) + " " + items[1] + ", end", items[0], items[2][:60], items[1] + " É"]
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in enumerate(items)], "item_id long, text string, doc_id long")
    got = {r["doc_id"]: r for r in contaminated_documents(_docs(spark, texts), benchmark).collect()}
    assert [got[i]["items"] for i in range(len(texts))] == [[], [], ["2"], ["1"], ["0"], ["2"] if len(items[2][:60].split()) > 10 else [], ["1"]]
    assert [len(got[i]["hits"]) for i in (0, 2, 3, 4)] == [0, 25, 10, 4] and got[6]["n_words"] == 11
    index = token_postings(_docs(spark, ["a x b", "a x x x b", "b"]))
    pairs = spark.createDataFrame([(1, "a", "b")], "phrase long, rare string, next string")
    assert [r["doc_id"] for r in proximity_matches(index, pairs, 2).collect()] == [0]


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(1)
    make = lambda syllables: " ".join("".join(rng.choices(syllables, k=3)) for _ in range(60))
    kinds = {"xx": ["ka", "lo", "mi"], "yy": ["str", "ent", "ung"], "zz": ["ção", "él", "ña"]}
    langs = [lang for lang in kinds for _ in range(20)]
    docs = _docs(spark, [make(kinds[lang]) for lang in langs], langs)
    profiles = learn_profiles(docs.where("doc_id % 2 = 0"))
    assert all(r["lang_pred"] == langs[r["doc_id"]] for r in identify_languages(docs, profiles).collect())
    odd = identify_languages(_docs(spark, [None, "", "12 !!"]), profiles).collect()
    assert {(r["lang_pred"], r["score"]) for r in odd} == {("und", 0.0)}
    assert identify_languages(docs, learn_profiles(docs.where("false"))).first()["lang_pred"] == "und"


def test_tokens_give_the_text_back(spark):
    texts = [None, "", "  two  spaces ", "日本 🎉\n<s>", "plain words, plain words", "x" * 5000]
    encoded = encode_documents(_docs(spark, texts), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = {r["doc_id"]: r for r in encoded.collect()}
    assert rows[0]["tokens"] is None and rows[1]["tokens"] == []
    assert all(rows[i]["decoded"] == t and rows[i]["round_trip"] and rows[i]["parity"] for i, t in enumerate(texts) if t is not None)


def test_unigram_models_are_rebuilt_from_their_file():
    def message(number, data):
        return bytes([number * 8 + 2, len(data)]) + data

    pieces = [("<unk>", 0.0, 2), (SPACE, -3.0, 1), ("a", -2.0, 1), ("b", -2.0, 1), (SPACE + "ab", -1.0, 1)]
    data = b"".join(
        message(1, message(1, text.encode()) + b"\x15" + np.float32(score).tobytes() + bytes([24, kind])) for text, score, kind in pieces
    )
    from sentencepiece import SentencePieceProcessor

    data += message(2, bytes([24, 1])) + message(3, b"")
    tokenizer, reference = build_tokenizer(parse_model(data)), SentencePieceProcessor(model_proto=data)
    for text in ("ab", "ab  ba", " a"):
        assert tokenizer.encode(text, add_special_tokens=False).ids == reference.encode(text)


def test_license_notices_are_found_with_their_place(spark):
    notice = "Licensed under the Apache License, Version 2.0"
    texts = [None, "", f"é words. {notice}. More", "the Apache people", "licensed under the  apache license (version 2.0)"]
    rows = {r["doc_id"]: r for r in find_licenses(_docs(spark, texts)).collect()}
    assert sorted(rows) == [2, 4] and {r["license"] for r in rows.values()} == {"Apache-2.0"}
    assert texts[2][rows[2]["start"] : rows[2]["end"]] == notice and rows[2]["coverage"] == 1


def test_license_variants_are_told_apart(spark):
    gpl = "This work is licensed under the GNU General Public License, version"
    full = common_templates()
    texts = {
        f"{gpl} 2.": "GPL-2.0", f"{gpl} 3.": "GPL-3.0", f"{gpl} 7.": None, "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0",
        "Licensed under CC BY 4.0": "CC-BY-4.0", **{f"Some words. {full[name]}": name for name in full if name.endswith("-text")},
        full["GPL-3.0-text"].replace("GENERAL PUBLIC", "OTHER PUBLIC", 1)[:3000]: None,
    }
    found = {r["doc_id"]: r["license"] for r in find_licenses(_docs(spark, list(texts))).collect()}
    assert [found.get(i) for i in range(len(texts))] == list(texts.values())


def test_quality_is_learned(spark):
    rng = random.Random(2)
    texts = [" ".join(_words(rng, 80)) if i % 2 else "BUY!! NOW!! " * 40 for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in score_quality(_docs(spark, [*texts, None]), labels).collect()}
    assert np.mean([(scores[i] > 0.5) == (i % 2 == 1) for i in range(100, 200)]) > 0.95 and scores[200] is not None
    assert score_quality(_docs(spark, texts), labels.where("false")).first()["score"] is None


@pytest.mark.parametrize("job", [near_duplicate_classes, dedupe_lines, find_licenses])
def test_empty_tables_give_no_rows(spark, job):
    assert job(_docs(spark, ["a"]).where("false")).count() == 0
