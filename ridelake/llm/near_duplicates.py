"""Near-duplicate documents by consistent weighted sampling over word shingles.

Every document is a bag of five-word shingles, weighted by how often it has
each one and, slightly, by how rare the shingle is in the corpus.  Improved
consistent weighted sampling (Ioffe, 2010) draws samples that two documents
share with a probability equal to their weighted Jaccard similarity.  Bands of
samples bring likely pairs together, whole samples discard the unlikely ones,
and the exact weighted similarity of the texts decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.blocks import compare_within_groups, local_roots, new_pairs
from ridelake.llm.graph import connected_components
from ridelake.llm.shingles import mixed, shingle_hashes
from ridelake.llm.workspace import Workspace

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 4
#: Buckets of the table of document frequencies.  Its error is a fixed share of the corpus, whatever its size.
FREQUENCY_BUCKETS = 1 << 16
#: Weight that a shingle gains per unit of inverse document frequency.  It stays small, so that a text copied all
#: over the corpus does not lose its weight against the few words in which its copies differ.
RARITY_GAIN = 0.05
#: Pairs that share fewer of their samples than this are not compared; it lies over four standard errors below 0.8.
LEAST_SHARED = 0.55

#: Texts that are hashed at a time.
_TEXTS = 64
_DRAWS = 1 << 16
_RNG = np.random.default_rng(20)
_SCALE = _RNG.gamma(2.0, 1.0, _DRAWS).astype(np.float32)
_LOG_COST = np.log(_RNG.gamma(2.0, 1.0, _DRAWS)).astype(np.float32)
_SHIFT = _RNG.random(_DRAWS, np.float32)
_MULTIPLIERS = _RNG.integers(0, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def _bags(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct shingles of each text and how often it has them."""
    # hashing takes many times the memory of the texts, so few are hashed at a time
    for first in range(0, len(texts), _TEXTS):
        hashes, counts = shingle_hashes(texts[first : first + _TEXTS], SHINGLE_WORDS)
        ends = np.cumsum(counts)
        for start, end in zip(ends - counts, ends):
            yield np.unique(hashes[start:end], return_counts=True)


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(48)).astype(np.int64)


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Weight of a shingle by its bucket, from the document frequencies of the whole corpus.

    The table has a fixed number of buckets, so it is safe to send to every task.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, documents = np.zeros(FREQUENCY_BUCKETS, np.int64), 0
        for batch in batches:
            for shingles, _ in _bags(batch["text"].tolist()):
                found[np.unique(_bucket(shingles))] += 1
                documents += len(shingles) > 0
        used = np.flatnonzero(found)
        yield pd.DataFrame({"bucket": np.append(used, -1), "documents": np.append(found[used], documents)})

    rows = (
        docs.select("text").mapInPandas(count, "bucket long, documents long")
        .groupBy("bucket").agg(F.sum("documents").alias("documents")).toPandas()
    )
    frequency = np.ones(FREQUENCY_BUCKETS)
    total = max(1, rows.loc[rows["bucket"] < 0, "documents"].sum())
    rows = rows[rows["bucket"] >= 0]
    frequency[rows["bucket"]] = rows["documents"]
    return (1 + RARITY_GAIN * np.log(np.maximum(total / frequency, 1))).astype(np.float32)


def weighted_samples(shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of consistent weighted samples for each bag; the bags begin at ``starts`` and are not empty."""
    log_weights = np.log(weights).astype(np.float32)
    names = (shingles >> np.uint64(16)).astype(np.uint32)
    samples = np.empty((len(starts), len(_MULTIPLIERS)), np.uint32)
    for i, multiplier in enumerate(_MULTIPLIERS):
        lanes = (shingles * multiplier).view(np.uint16).reshape(-1, 4)
        scale, shift = _SCALE[lanes[:, 3]], _SHIFT[lanes[:, 1]]
        level = np.floor(log_weights / scale + shift)
        cost = _LOG_COST[lanes[:, 2]] - scale * (level - shift + np.float32(1))
        bits = cost.view(np.int32)
        rank = (bits ^ ((bits >> 31) & 0x7FFFFFFF)).astype(np.int64)
        sample = names ^ (level.astype(np.int32).view(np.uint32) * np.uint32(0x9E3779B1))
        samples[:, i] = np.minimum.reduceat((rank << 32) | sample, starts) & 0xFFFFFFFF
    return samples


def _sampled(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(doc_id, same, same2, samples, bands)`` of every document that has words."""

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _TEXTS):
                part = batch.iloc[start : start + _TEXTS]
                bags = list(_bags(part["text"].tolist()))
                full = np.array([len(s) > 0 for s, _ in bags])
                if not full.any():
                    continue
                shingles = np.concatenate([s for s, _ in bags])
                often = np.concatenate([n for _, n in bags])
                sizes = np.array([len(s) for s, _ in bags])[full]
                drawn = weighted_samples(shingles, often * weights[_bucket(shingles)], np.cumsum(sizes) - sizes)
                bands = np.zeros((len(drawn), BANDS), np.uint64)
                for row in range(ROWS):
                    bands = mixed(bands + drawn[:, row::ROWS].astype(np.uint64) + np.uint64(1))
                yield pd.DataFrame(
                    {
                        **{name: part[name].to_numpy()[full] for name in ("doc_id", "same", "same2")},
                        "samples": [row.tobytes() for row in drawn.astype(np.uint16)],
                        "bands": list(bands.view(np.int64)),
                    }
                )

    return docs.select(
        "doc_id", "text", F.xxhash64("text").alias("same"), F.xxhash64(F.lit(1), "text").alias("same2")
    ).mapInPandas(sample, "doc_id long, same long, same2 long, samples binary, bands array<long>")


def _links(members: np.ndarray, linked: np.ndarray) -> pd.DataFrame | None:
    """Edges that keep together what ``linked`` joins: one for each member that is not the smallest of its part."""
    roots = local_roots(linked, members)
    joined = roots != members
    return pd.DataFrame({"a": members[joined], "b": roots[joined]}) if joined.any() else None


def _sharing_samples(group: dict[str, np.ndarray], second: np.ndarray) -> pd.DataFrame | None:
    samples = np.frombuffer(b"".join(group["samples"]), np.uint16).reshape(len(second), -1)
    shared = np.zeros((len(second), len(second)), np.uint8)
    for column in samples.T:
        shared += column[:, None] == column[None, :]
    return _links(group["doc_id"], (shared >= LEAST_SHARED * samples.shape[1]) & new_pairs(second))


def weighted_similarities(texts: list[str | None], weights: np.ndarray) -> np.ndarray:
    """Matrix of the exact weighted Jaccard similarities of ``texts``; a text without words has none.

    The n-th time a text has a shingle counts as an element of its own, which
    makes the sum of the smaller weights that of the elements two texts share.
    """
    items, owners = [], []
    for i, (shingles, often) in enumerate(_bags(texts)):
        repeated = np.repeat(shingles, often)
        nth = np.arange(len(repeated)) - np.repeat(np.cumsum(often) - often, often)
        items.append(np.stack((repeated, nth.astype(np.uint64)), 1))
        owners.append(np.full(len(repeated), i))
    items, owners = np.concatenate(items), np.concatenate(owners)
    worth = weights[_bucket(items[:, 0])].astype(float)
    totals = np.bincount(owners, worth, len(texts))
    keys, columns, uses = np.unique(
        mixed(items[:, 0] + items[:, 1] * np.uint64(0xD1B54A32D192ED03)), return_inverse=True, return_counts=True
    )
    value = np.zeros(len(keys))
    value[columns] = worth
    order = np.argsort(columns, kind="stable")
    order = order[uses[columns[order]] > 1]
    places = np.cumsum(uses > 1) - 1
    columns, owners, value = places[columns[order]], owners[order], value[uses > 1]
    common = np.zeros((len(texts), len(texts)))
    for start in range(0, len(value), 2048):
        low, high = np.searchsorted(columns, (start, start + 2048))
        has = np.zeros((len(texts), min(2048, len(value) - start)))
        has[owners[low:high], columns[low:high] - start] = 1
        common += (has * value[start : start + 2048]) @ has.T
    union = totals[:, None] + totals[None, :] - common
    return np.divide(common, union, out=np.zeros_like(common), where=union > 0)


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per ``doc_id`` of ``docs``: the smallest id of its class, and whether it is the one to keep.

    A class holds the documents that links of weighted Jaccard ``similarity``
    or more connect; exact copies are always linked.  A document whose text is
    NULL or has no word is a class of its own; one of fewer than five words is
    a single shingle.  Rows that share a ``doc_id`` count as one document.  Rows
    without one are not compared: they have no class and are kept.  Only the
    columns ``doc_id`` and ``text`` are read.
    """
    every, docs = docs.select("doc_id"), docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    work = Workspace(docs.sparkSession, "near-duplicates")
    weights = shingle_weights(docs)
    sampled = work.save(_sampled(docs, weights))
    copies = sampled.groupBy("same", "same2").agg(F.min("doc_id").alias("first"))
    copied = sampled.join(copies, ["same", "same2"]).where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    different = sampled.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    near = compare_within_groups(
        different.select("doc_id", "samples", F.posexplode("bands").alias("band", "key")),
        ["band", "key"], "doc_id", F.lit(1), 1024, _sharing_samples, "a long, b long",
    )
    groups = connected_components(near, work)

    def similar(group: dict[str, np.ndarray], second: np.ndarray) -> pd.DataFrame | None:
        alike = weighted_similarities(list(group["text"]), weights) >= similarity - 1e-9
        return _links(group["doc_id"], alike & new_pairs(second))

    compared = compare_within_groups(
        docs.join(groups.withColumnRenamed("node", "doc_id"), "doc_id"),
        ["component"], "doc_id", F.length("text"), 1_000_000, similar, "a long, b long",
    )
    classes = connected_components(compared.unionByName(copied), work)
    work.drop(sampled, groups)
    class_id = F.coalesce("component", "doc_id")
    return (
        every.distinct()
        .join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", class_id.alias("class_id"), class_id.eqNullSafe(F.col("doc_id")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, the one with the smallest id."""
    dropped = near_duplicate_classes(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
