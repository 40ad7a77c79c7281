"""The language model against plain counts, and on texts whose words follow from those before them."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from ridelake.llm.language_model import score_texts

SCHEMA = "doc_id long, text string, score string, n_tokens long"


def _tokens(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize("frequent_words", [1 << 18, 40, 0])
def test_base_scores_match_plain_counts(spark, frequent_words):
    rng = random.Random(7)
    texts = [None, "", " \n", "É é The the\tTHE", "x" * 70_000, "never seen before"]
    texts += [" ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(80))) for _ in range(200)]
    rows = [(None if i == 3 else 2**60 + i, text) for i, text in enumerate(texts)] + [(2**60 + 9, texts[9])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    training = docs.where("doc_id IS NULL OR doc_id % 3 <> 0")
    counts = Counter(token for i, text in rows if i is None or i % 3 for token in _tokens(text))
    total, free = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    got = sorted(score_texts(docs, training, frequent_words=frequent_words).collect(), key=lambda r: r["doc_id"] or 0)
    assert len(got) == len(rows)
    for row, (doc_id, text) in zip(got, sorted(rows, key=lambda r: r[0] or 0)):
        tokens = _tokens(text)
        assert (row["doc_id"], row["n_tokens"], row["train_tokens"]) == (doc_id, len(tokens), total)
        assert row["n_known"] == sum(counts[t] > 0 for t in tokens)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[t] + 0.5) / free) for t in tokens))
        assert row["score"] < 0


def test_words_that_follow_from_others_are_likelier(spark):
    rng = random.Random(3)

    def text():
        # each word allows two successors, as frequent as all others
        at, words = rng.randrange(24), []
        for _ in range(120):
            words.append(f"{chr(97 + at)}x")
            at = (at * 2 + rng.randrange(2)) % 24
        return " ".join(words)

    docs = spark.createDataFrame([(i, text()) for i in range(1200)], "doc_id long, text string")
    held_out = score_texts(docs, docs.where("doc_id % 4 <> 0"), rounds=2).where("doc_id % 4 = 0")
    gain = held_out.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
    # knowing the last word makes the next one up to twelve times as likely
    assert 0.8 * math.log10(12) < gain < math.log10(12)


def test_nothing_learned_and_nothing_to_score(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 7), (2, None, None, None)], SCHEMA)
    rows = score_texts(docs, docs.where("false")).collect()
    assert [(r["n_known"], r["train_tokens"]) for r in sorted(rows)] == [(0, 0)] * 2 and all(math.isfinite(r["score"]) for r in rows)
    assert score_texts(docs.where("false"), docs).count() == 0
