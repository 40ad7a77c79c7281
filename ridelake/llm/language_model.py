"""Scoring texts with a hashed maximum-entropy language model.

The probability of a word is that of its class, given the words before it, times
that of the word among its class.  The most frequent words are classes of their
own; all others fall into classes by their last letters.  The class is a softmax
over the weights of three features, hashed into tables of fixed size: the last
word, the last two, and the one before the last alone.  Within a class only the
frequency of the word counts, for which the softmax has a closed form.

Weights are learned on all training texts at once: every task makes gradient
updates of its own over its part of them, and the mean of their weights, by how
often each feature was seen, starts the next round.  Counts of words are exact.
The most frequent words are sent to all tasks, up to a fixed number; the counts
of all others meet the texts in a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ridelake.llm.shingles import SPACED_FOLDED, mixed, word_endings
from ridelake.llm.workspace import Workspace

#: Words whose counts are sent to all tasks; rarer ones are joined.
FREQUENT_WORDS = 1 << 18
#: Words that are a class of their own, and classes of the others.
SINGLE_WORDS, ENDING_CLASSES = 32, 32
CLASSES = SINGLE_WORDS + ENDING_CLASSES
FEATURES, BUCKETS = 3, 1 << 12
ROUNDS = 1
_RATE, _TOKENS = 0.15, 8192
_BLOCK = 512
#: Stand for the end of a text and for what lies before its first word.
_END, _START = (mixed(np.array([n], np.uint64)) & ~np.uint64(ENDING_CLASSES - 1) for n in (1, 2))


@dataclass
class Vocabulary:
    """Counts of the training tokens: of all, and one by one of the most frequent."""

    tokens: int
    words: int
    #: ids of the frequent words in order, and their counts
    frequent: np.ndarray
    uses: np.ndarray
    single: np.ndarray
    #: tokens and distinct words of each class
    class_tokens: np.ndarray
    class_words: np.ndarray

    def classes(self, ids: np.ndarray) -> np.ndarray:
        found = (ids & np.uint64(ENDING_CLASSES - 1)).astype(np.int64) + SINGLE_WORDS
        if len(self.single):
            at = np.minimum(np.searchsorted(self.single, ids), len(self.single) - 1)
            found = np.where(self.single[at] == ids, at, found)
        return found

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """Count of each of ``ids``, or -1 if it is not among the frequent words."""
        if not len(self.frequent):
            return np.full(len(ids), -1)
        at = np.minimum(np.searchsorted(self.frequent, ids), len(self.frequent) - 1)
        return np.where(self.frequent[at] == ids, self.uses[at], -1)


def text_tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the tokens of all ``texts``, two starts before each text and an end after it, and the tokens of each.

    The last bits of an id are the class that the word's ending gives it.
    """
    hashes, counts, endings = word_endings(texts, SPACED_FOLDED)
    low = np.uint64(ENDING_CLASSES - 1)
    ids = (hashes & ~low) | (mixed(endings) & low)
    every = np.full(len(ids) + 3 * len(texts), _START[0])
    ends = np.cumsum(counts + 3)
    every[ends - 1] = _END[0]
    every[np.arange(len(ids)) + np.repeat(ends - 1 - np.cumsum(counts), counts)] = ids
    return every, counts + 1


def _examples(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of the tokens, the row of each feature of each token in the table of weights, and the tokens of each text."""
    every, counts = text_tokens(texts)
    at = np.flatnonzero(every != _START[0])
    last, before = every[at - 1], every[at - 2]
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    rows = [last >> shift, mixed(last + mixed(before)) >> shift, mixed(before) >> shift]
    return every[at], np.stack([row.astype(np.int64) + i * BUCKETS for i, row in enumerate(rows)]), counts


def _class_probabilities(weights: np.ndarray, prior: np.ndarray, rows: np.ndarray) -> np.ndarray:
    found = weights[rows[0]]
    for row in rows[1:]:
        found += weights[row]
    found += prior
    found -= found.max(axis=1, keepdims=True)
    np.exp(found, out=found)
    found /= found.sum(axis=1, keepdims=True)
    return found


def count_tokens(texts: DataFrame) -> DataFrame:
    """``(word, uses)`` of every distinct token of the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def settled() -> pa.RecordBatch:
            words, uses = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(uses)], ["word", "uses"])

        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                every, _ = text_tokens(batch.column("text").slice(start, 512).to_pylist())
                waiting.append(every[every != _START[0]])
                size += len(waiting[-1])
                if size > 1 << 22:
                    yield settled()
                    waiting, size = [], 0
        if waiting:
            yield settled()

    return texts.select("text").mapInArrow(count, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))


def learn_vocabulary(counts: DataFrame, frequent_words: int = FREQUENT_WORDS) -> Vocabulary:
    """Totals of ``counts``, and the frequent words: all down to a count that leaves ``frequent_words`` at most."""
    size = F.floor(F.log2("uses") * 16)
    steps = counts.groupBy(size.alias("size")).agg(F.count("*").alias("words")).toPandas().sort_values("size", ascending=False)
    fitting = steps["size"][steps["words"].cumsum() <= frequent_words]
    frequent = counts.where(size >= (int(fitting.min()) if len(fitting) else 1 << 20)).toPandas().sort_values("word")
    ids = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(ids)
    ids, uses = ids[order], frequent["uses"].to_numpy(np.int64)[order]
    single = np.sort(ids[np.argsort(-uses, kind="stable")[:SINGLE_WORDS]])
    ending = F.col("word").bitwiseAND(F.lit(ENDING_CLASSES - 1)).cast("int")
    classes = counts.groupBy(ending.alias("ending")).agg(F.sum("uses").alias("uses"), F.count("*").alias("words")).toPandas()
    tokens, words = np.zeros(CLASSES), np.zeros(CLASSES)
    tokens[classes["ending"] + SINGLE_WORDS], words[classes["ending"] + SINGLE_WORDS] = classes["uses"], classes["words"]
    vocabulary = Vocabulary(int(tokens.sum()), int(words.sum()), ids, uses, single, tokens, words)
    own = vocabulary.counts(single)
    endings = (single & np.uint64(ENDING_CLASSES - 1)).astype(np.int64) + SINGLE_WORDS
    np.subtract.at(tokens, endings, own)
    np.subtract.at(words, endings, 1)
    tokens[: len(single)], words[: len(single)] = own, 1
    return vocabulary


def _prior(vocabulary: Vocabulary) -> np.ndarray:
    return np.log((vocabulary.class_tokens + 0.5) / (vocabulary.class_tokens + 0.5).sum()).astype(np.float32)


def train_weights(texts: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> np.ndarray:
    """Weight of each class for each bucket of each feature, learned from the column ``text``."""
    spark, prior = texts.sparkSession, _prior(vocabulary)
    weights = np.zeros((FEATURES * BUCKETS, CLASSES), np.float32)
    known = spark.sparkContext.broadcast(vocabulary)
    for _ in range(rounds):
        start = spark.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = start.value.copy(), np.zeros(FEATURES * BUCKETS, np.int64)
            squares = np.full(own.shape, 1e-2, np.float32)
            for batch in batches:
                for first in range(0, batch.num_rows, 512):
                    ids, rows, _ = _examples(batch.column("text").slice(first, 512).to_pylist())
                    wanted = known.value.classes(ids)
                    seen += np.bincount(rows.ravel(), minlength=len(seen))
                    for at in range(0, len(ids), _TOKENS):
                        part, target = rows[:, at : at + _TOKENS], wanted[at : at + _TOKENS]
                        error = _class_probabilities(own, prior, part)
                        error[np.arange(len(target)), target] -= 1
                        for row in part:
                            order = np.argsort(row, kind="stable")
                            row = row[order]
                            begins = np.flatnonzero(np.diff(row, prepend=-1))
                            slope, touched = np.add.reduceat(error[order], begins), row[begins]
                            squares[touched] += slope * slope
                            own[touched] -= _RATE * slope / np.sqrt(squares[touched])
            for block in np.flatnonzero(seen.reshape(-1, _BLOCK).any(axis=1)):
                at = slice(block * _BLOCK, (block + 1) * _BLOCK)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(block)], pa.int32()), pa.array([own[at].astype(np.float16).tobytes()]), pa.array([seen[at].tobytes()])],
                    ["block", "weights", "seen"],
                )

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            for batch in batches:
                for block, own, seen in zip(*(batch.column(i).to_pylist() for i in range(3))):
                    seen = np.frombuffer(seen, np.int64)
                    own = np.frombuffer(own, np.float16).reshape(_BLOCK, CLASSES) * seen[:, None].astype(np.float64)
                    total = sums.setdefault(block, (np.zeros(own.shape), np.zeros(_BLOCK, np.int64)))
                    sums[block] = total[0] + own, total[1] + seen
            for block, (own, seen) in sums.items():
                mean = (own / np.maximum(seen, 1)[:, None]).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([mean.tobytes()])], ["block", "weights"])

        learned = texts.select("text").mapInArrow(learn, "block int, weights binary, seen binary")
        for row in learned.repartition("block").mapInArrow(average, "block int, weights binary").collect():
            weights[row["block"] * _BLOCK : (row["block"] + 1) * _BLOCK] = np.frombuffer(row["weights"], np.float32).reshape(_BLOCK, CLASSES)
    return weights


def score_texts(docs: DataFrame, training: DataFrame, rounds: int = ROUNDS, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """The columns of ``docs`` but ``text``, and how likely each ``text`` is by a model of those of ``training``.

    Columns of ``docs`` that are named like those below are replaced.

    ``score`` is the decimal logarithm of the probability of the whole text, and
    ``base_score`` the same by the frequency of each token alone, in which every
    count is half a token higher and one word is kept free for those never seen.
    ``n_tokens`` counts words and one end, ``n_known`` those seen in training,
    ``train_tokens`` all of training.  Words are what ASCII white space
    separates, with A-Z in lower case.  A NULL text is an empty one.  Rows that
    repeat count as often as they occur.  If nothing was learned, all words are
    equally unknown.
    """
    work = Workspace(docs.sparkSession, "language-model")
    context = docs.sparkSession.sparkContext
    counts = work.save(count_tokens(training))
    vocabulary = learn_vocabulary(counts, frequent_words)
    known, weights = context.broadcast(vocabulary), context.broadcast(train_weights(training, vocabulary, rounds))
    prior = _prior(vocabulary)
    # a word that is its own class is certain there; in the others, one word is kept free
    class_size = np.log10(vocabulary.class_tokens + 0.5 * (vocabulary.class_words + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids, rows, tokens = _examples(part.column("text").to_pylist())
                begins = np.cumsum(tokens) - tokens
                uses, classes = known.value.counts(ids), known.value.classes(ids)
                chance = np.concatenate([
                    np.take_along_axis(
                        _class_probabilities(weights.value, prior, rows[:, at : at + _TOKENS]), classes[at : at + _TOKENS, None], 1
                    )
                    for at in range(0, len(ids), _TOKENS)
                ])
                chance = np.log10(np.maximum(chance[:, 0].astype(float), 1e-30))
                frequency = np.where(uses >= 0, np.log10(np.maximum(uses, 0) + 0.5), 0)
                among = np.where(classes < SINGLE_WORDS, -frequency, -class_size[classes])
                rare = np.flatnonzero(uses < 0)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("_row"), part.column("_kept"), pa.array(tokens), pa.array(np.add.reduceat((uses >= 0).astype(np.int64), begins)),
                        pa.array(np.add.reduceat(frequency, begins)), pa.array(np.add.reduceat(chance + among, begins)),
                        pa.ListArray.from_arrays(
                            pa.array(np.searchsorted(rare, np.append(begins, len(ids))).astype(np.int32)), pa.array(ids[rare].view(np.int64))
                        ),
                    ],
                    ["_row", "_kept", "_tokens", "_known", "_frequency", "_chance", "_rare"],
                )

    keep = [name for name in docs.columns if name not in ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    numbers = "_tokens long, _known long, _frequency double, _chance double, _rare array<long>"
    schema = StructType(
        [StructField("_row", LongType()), StructField("_kept", docs.select(*keep).schema), *StructType.fromDDL(numbers).fields]
    )
    kept = F.struct(*keep) if keep else F.struct(F.lit(None).alias("_"))
    scored = work.save(
        docs.select(F.monotonically_increasing_id().alias("_row"), kept.alias("_kept"), "text").mapInArrow(score, schema)
    )
    # rows of the written table keep their number; only words that are not frequent meet the counts of all words
    rare = (
        scored.select("_row", F.explode("_rare").alias("word")).groupBy("word", "_row").agg(F.count("*").alias("times"))
        .join(counts, "word", "left")
        .groupBy("_row").agg(
            F.sum(F.when(F.col("uses") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("times") * F.log10(F.coalesce("uses", F.lit(0)) + 0.5)).alias("rare_frequency"),
        )
    )
    frequency = F.col("_frequency") + F.coalesce("rare_frequency", F.lit(0.0))
    free = math.log10(vocabulary.tokens + 0.5 * (vocabulary.words + 1))
    return scored.join(rare, "_row", "left").select(
        "_kept.*",
        F.col("_tokens").alias("n_tokens"),
        (F.col("_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (frequency - F.col("_tokens") * free).alias("base_score"),
        (frequency + F.col("_chance")).alias("score"),
    )
