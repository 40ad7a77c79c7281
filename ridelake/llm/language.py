"""Language of a text by rank-order profiles of its n-grams.

A profile lists the most frequent runs of one to three letters of a language,
the most frequent first.  A text belongs to the language in whose profile its
own most frequent runs are least out of place (Cavnar and Trenkle, 1994).
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.batches import add_computed
from ridelake.llm.workspace import send_package

PROFILE_SIZE = 300
UNDETERMINED = "und"
_CHUNK = 1 << 19


@functools.cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngram_codes(text: str) -> np.ndarray:
    """Runs of one to three letters of ``text`` as numbers; the edges of words count as a letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.concatenate(([0], np.where(_is_letter()[codes], codes, 0), [0])).astype(np.uint64)
    letters = letters[np.concatenate(([True], (letters[1:] > 0) | (letters[:-1] > 0)))]
    if len(letters) < 3:
        return np.empty(0, np.uint64)
    pairs = (letters[:-1] << np.uint64(21)) | letters[1:]
    triples = (pairs[:-1] << np.uint64(21)) | letters[2:]
    return np.concatenate((letters[letters > 0], pairs, triples[letters[1:-1] > 0]))


def most_frequent(codes: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The ``size`` most frequent of ``codes``, the smaller of equally frequent ones first."""
    found, counts = np.unique(codes, return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:size]]


@dataclass
class Profiles:
    """Ranks of n-grams in each language: one row for each n-gram of any profile, one column for each language."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language of ``text`` and how well it fits, from 0 to 1."""
        codes = ngram_codes(text) if text and self.languages else []
        if not len(codes):
            return UNDETERMINED, 0.0
        own = most_frequent(codes, self.size)
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        known = self.grams[at] == own
        ranks = np.where(known[:, None], self.ranks[at], -1)
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(np.argmin(apart))
        return self.languages[best], float(1 - apart[best] / (self.size * len(own)))


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of every language in ``lang``, from all of ``text``; rows where either is NULL teach nothing.

    The result has at most ``size`` n-grams for each language.
    """
    send_package(labelled.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        waiting: dict[str, list[np.ndarray]] = {}

        def settle(lang: str) -> None:
            found, counts = np.unique(np.concatenate(waiting.pop(lang)), return_counts=True)
            if lang in totals:
                found = np.concatenate((found, totals[lang][0]))
                found, places = np.unique(found, return_inverse=True)
                counts = np.bincount(places, np.concatenate((counts, totals[lang][1]))).astype(np.int64)
            totals[lang] = found, counts

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                parts = waiting.setdefault(lang, [])
                parts.append(ngram_codes(text))
                if sum(map(len, parts[-64:])) > _CHUNK or len(parts) >= 64:
                    settle(lang)
        for lang in list(waiting):
            settle(lang)
        for lang, (found, counts) in totals.items():
            yield pd.DataFrame({"lang": lang, "gram": found.view(np.int64), "uses": counts})

    by_use = Window.partitionBy("lang").orderBy(F.desc("uses"), "gram")
    top = (
        labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
        .mapInPandas(count, "lang string, gram long, uses long")
        .groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
        .withColumn("rank", F.row_number().over(by_use) - 1)
        .where(F.col("rank") < size)
        .toPandas()
    )
    languages = sorted(top["lang"].unique())
    grams, rows = np.unique(top["gram"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    ranks = np.full((len(grams), len(languages)), -1)
    ranks[rows, np.searchsorted(languages, top["lang"])] = top["rank"]
    return Profiles(languages, grams, ranks, size)


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``, from its ``text`` alone.

    A text that is NULL or has no letter is ``und`` with score 0, as is every
    text when no language was learned.  Of languages that fit equally well the
    first in the alphabet is taken.  Rows without a ``doc_id`` are judged like others.
    """
    identify = lambda texts: list(zip(*map(profiles.identify, texts)))
    return add_computed(docs, ["doc_id"], ["text"], identify, "lang_pred string, score double")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose language cannot be told, with ``lang`` set to the language found.

    The profiles are learned from the documents that state a language.  Every
    row is judged by its own text, whether it has a ``doc_id`` or not.
    """
    profiles = learn_profiles(docs)

    def identify(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([profiles.identify(text)[0] for text in batch], dtype=object)

    # marked as not deterministic so that Spark runs it once a row, not again for the filter
    language = F.pandas_udf(identify, "string").asNondeterministic()
    return docs.withColumn("lang", language("text")).where(F.col("lang") != UNDETERMINED)
