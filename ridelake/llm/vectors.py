"""Near-duplicate vectors through binary codes learned by iterative quantisation.

A rotation of the centred vectors is fitted so that their signs lose little
(Gong and Lazebnik, 2011).  Runs of code bits index the vectors in several hash
tables, and the original vectors decide about all that share an entry.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.blocks import compare_within_groups, local_roots, new_pairs
from ridelake.llm.graph import connected_components
from ridelake.llm.workspace import Workspace

COSINE = 0.9
#: Rows on which the rotations are fitted; all rows are coded and indexed.
SAMPLE_ROWS = 20_000
#: Share of pairs just at the cosine bound that some table must bring together.
RECALL = 0.97
#: Vectors that are compared at once; members of larger groups are moved once for each such block.
BLOCK = 1024
LEAST_BITS = 6
#: Code bits on which the agreement of pairs is measured, at least.
MEASURED_BITS = 512
#: More tables than this are not worth moving.
MOST_TABLES = 1000


def bound_pairs(sample: np.ndarray, centre: np.ndarray, cosine: float, random: bool, count: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``sample``, and for each a vector as far from ``centre`` that lies just at ``cosine`` from it.

    It lies in a ``random`` direction or else in that of another row.
    """
    rng = np.random.default_rng(7)
    first = sample[rng.integers(len(sample), size=count)]
    own = first - centre
    away = rng.standard_normal(own.shape) if random else sample[rng.integers(len(sample), size=count)] - centre
    length = np.linalg.norm(own, axis=1, keepdims=True)
    away = away - own * (away * own).sum(axis=1, keepdims=True) / np.maximum(length, 1e-12) ** 2
    away *= length / np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)

    def turned(angle: np.ndarray) -> np.ndarray:
        vectors = centre + np.cos(angle) * own + np.sin(angle) * away
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    near, far = np.zeros((count, 1)), np.full((count, 1), math.pi / 2)
    for _ in range(30):
        middle = (near + far) / 2
        linked = (first * turned(middle)).sum(axis=1, keepdims=True) >= cosine
        near, far = np.where(linked, middle, near), np.where(linked, far, middle)
    return first, turned(near)


def table_layout(rows: int, bound: list[np.ndarray], others: np.ndarray, recall: float = RECALL) -> tuple[int, int]:
    """Bits of a table entry, and the number of tables.

    ``bound`` has kinds of pairs at the cosine bound, and ``others`` any pairs,
    each as the share of code bits in which a pair agrees.  Every kind is
    brought together with a chance of ``recall``.  Longer entries keep groups
    small but take more tables; the layout that moves the fewest vectors wins.
    Where codes cannot tell near pairs from others, as among few vectors that are
    all alike, entries have no bits: all vectors share one, and are compared in blocks.
    """
    best = (math.inf, 0, 1)
    for bits in range(LEAST_BITS, 33):
        copies = 1 + rows * np.mean(others**bits) / BLOCK
        tables = 1
        while tables <= MOST_TABLES and tables * copies < best[0] and min(np.mean(1 - (1 - same**bits) ** tables) for same in bound) < recall:
            tables += 1
        if tables <= MOST_TABLES:
            best = min(best, (tables * copies, bits, tables))
    return best[1:]


def fit_rotation(centred: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """An orthogonal matrix that turns ``centred`` rows towards the corners of a cube."""
    start = np.random.default_rng(seed).standard_normal((centred.shape[1],) * 2)
    rotation = np.linalg.qr(start)[0]
    for _ in range(rounds):
        codes = np.where(centred @ rotation > 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(codes.T @ centred)
        rotation = (left @ right).T
    return rotation


def _unit(vectors: np.ndarray) -> np.ndarray:
    # scaling by the largest component first keeps the squares of very large and very small ones finite
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _stacked(values, width: int) -> np.ndarray:
    """Vectors as rows of unit length, the shorter ones filled up with zeros."""
    rows = np.zeros((len(values), width))
    for i, value in enumerate(values):
        rows[i, : len(value)] = value
    return _unit(rows)


def linked_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per ``vec_id``: direct links, smallest id reachable over links, and whether that is itself.

    Two vectors are linked when their cosine, in double precision, is at least
    ``cosine``.  Vectors that are NULL or zero, or hold a NULL or non-finite
    component, and vectors of different length link with nothing.  Equal
    vectors link like any others.  A row repeated under one id counts once.
    Rows without an id are one row of the result and link with nothing.
    Only ``vec_id`` and ``embedding`` are read.
    """
    rows = embeddings.select("vec_id", "embedding")
    work = Workspace(rows.sparkSession, "vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).dropDuplicates(["vec_id"])
    total, width = valid.agg(F.count("*"), F.max(F.size("embedding"))).first()
    ids = rows.select("vec_id").distinct()
    if total < 2:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    share = min(1.0, SAMPLE_ROWS / total)
    sample = _stacked(valid.sample(share, seed=5).limit(2 * SAMPLE_ROWS).toPandas()["embedding"].tolist() or [np.ones(width)], width)
    centre = sample.mean(axis=0)
    rotations = [fit_rotation(sample - centre, seed) for seed in range(math.ceil(MEASURED_BITS / width))]

    def agreement(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return np.mean([(((first - centre) @ r > 0) == ((second - centre) @ r > 0)).mean(axis=1) for r in rotations], axis=0)

    # centring widens the angles of vectors that share a direction, so the agreement is measured, not taken from the cosine
    bound = [agreement(*bound_pairs(sample, centre, cosine, random)) for random in (False, True)]
    mixed = np.random.default_rng(3).permutation(sample)[:4000]
    bits, tables = table_layout(total, bound, agreement(mixed, np.roll(mixed, 1, axis=0)))
    needed = max(1, math.ceil(bits * tables / width))
    rotations = rotations[:needed] + [fit_rotation(sample - centre, seed) for seed in range(len(rotations), needed)]
    powers = 1 << np.arange(bits, dtype=np.int64)

    def index(batches):
        for batch in batches:
            vectors = _stacked(batch["embedding"].tolist(), width) - centre
            signs = np.concatenate([vectors @ r > 0 for r in rotations], axis=1)
            entries = np.stack([signs[:, t * bits : (t + 1) * bits] @ powers for t in range(tables)], 1)
            yield batch.assign(entries=list(entries), length=batch["embedding"].map(len))

    def compare(group: dict[str, np.ndarray], second: np.ndarray) -> pd.DataFrame | None:
        vectors = _stacked(group["embedding"], group["length"][0])
        linked = (vectors @ vectors.T >= cosine) & new_pairs(second)
        if not linked.any():
            return None
        entries = np.stack(group["entries"])
        counted = linked.copy()
        for earlier in entries[:, : group["table"][0]].T:
            counted &= earlier[:, None] != earlier[None, :]
        ids = group["vec_id"]
        found = linked.any(axis=1)
        return pd.DataFrame({"vec_id": ids, "links": counted.sum(axis=1), "root": local_roots(linked, ids)})[found]

    kind = dict(rows.dtypes)["embedding"]
    indexed = valid.mapInPandas(index, f"vec_id long, embedding {kind}, entries array<long>, length int")
    found = work.save(
        compare_within_groups(
            indexed.select("*", F.posexplode("entries").alias("table", "entry")),
            ["table", "entry", "length"], "vec_id", F.lit(1), BLOCK, compare, "vec_id long, links long, root long",
        )
    )
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")), work)
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    component = F.coalesce("component", "vec_id")
    return (
        ids.join(links, "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )
