"""The trie of conversations that begin alike, to see how much of their context can be shared.

Conversations are dealt by range into shards, in the order of their turns, so
those that begin alike stand together.  A shard puts the hashes of turns into a
matrix, one row a conversation, padded where it has no more turns.  Sorted row by
row, a node of the trie is a range of rows that agree in their first columns: it
starts where a column up to its depth changes.  All figures of a node are sums
over its rows and over neighbouring pairs of them.  Nodes at the edge of a shard
may go on in the next one; their figures are added up afterwards, which leaves
only a few rows for each shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.shingles import mixed
from ridelake.llm.workspace import Workspace
from ridelake.operators.lookups import bounded_broadcast

#: Turns that one task holds at a time, about.
SHARD_TURNS = 1_000_000
_COLUMNS = 64
_PAD = np.iinfo(np.int64).min
_NODES = (
    "shard int, kind string, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "shared long, above long, ends string, node long, parent_node long, turns array<long>, sizes array<long>"
)
_SEAM = "node long, depth int, n_convs long, n_children long, n_leaves long, shared long, above long, ends string"
_PARTS = f"{_SEAM}, conv_id long, parent_node long"
_TYPES = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}


def _arrow_schema(columns: str) -> pa.Schema:
    return pa.schema([(name, _TYPES[kind]) for name, kind in (column.split() for column in columns.split(", "))])


class _Shard:
    """Some conversations in order: ``ids``, their numbers of turns, and how many turns each shares with the one before."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, turns: np.ndarray, sizes: np.ndarray):
        self.turns, self.starts = turns, np.cumsum(lengths) - lengths
        self.total = np.concatenate(([0], np.cumsum(sizes)))
        order = np.argsort(ids, kind="stable")
        bands = range(0, int(lengths.max()), _COLUMNS)
        # from the last columns to the first, so that the first ones decide; padding comes before any turn
        for band in reversed(bands):
            longer = lengths[order] > band
            rows = order[longer]
            order = np.concatenate((order[~longer], rows[np.lexsort(self._matrix(rows, lengths, band).T[::-1])]))
        self.ids, self.lengths, self.starts = ids[order], lengths[order], self.starts[order]
        self.common = np.zeros(len(ids), np.int64)
        changed = np.zeros(len(ids), bool)
        for band in bands:
            rows = np.flatnonzero(self.lengths > band)
            matrix = self._matrix(rows, self.lengths, band)
            changes = np.ones(matrix.shape, bool)
            changes[1:] = matrix[1:] != matrix[:-1]
            # a row whose neighbour has ended has changed against it
            changes[:, 0] |= changed[rows] | (np.diff(rows, prepend=-2) > 1)
            changes = np.logical_or.accumulate(changes, axis=1)
            self.common[rows] += (~changes).sum(axis=1)
            changed[rows] = changes[:, -1]
        self.common = np.minimum(self.common, self.lengths)
        self.common[0] = -1

    def _matrix(self, rows: np.ndarray, lengths: np.ndarray, band: int) -> np.ndarray:
        columns = np.arange(band, min(band + _COLUMNS, int(lengths.max())))
        inside = columns < lengths[rows, None]
        return np.where(inside, self.turns[np.where(inside, self.starts[rows, None] + columns, 0)], _PAD)

    def bytes_of(self, rows: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Size of the first ``turns`` of some rows."""
        return self.total[self.starts[rows] + turns] - self.total[self.starts[rows]]

    def path(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        at = slice(self.starts[row], self.starts[row] + self.lengths[row])
        return self.turns[at], np.diff(self.total[at.start : at.stop + 1])


def _names(path: np.ndarray) -> np.ndarray:
    """A name for each beginning of ``path``, from none of its turns to all."""
    names = [np.zeros(1, np.uint64)]
    for turn in path.view(np.uint64):
        names.append(mixed(names[-1] * np.uint64(0x9E3779B97F4A7C15) + turn + np.uint64(1)))
    return np.concatenate(names).view(np.int64)


def _digest(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def _shard_nodes(number: int, shard: _Shard) -> Iterator[dict]:
    """The nodes of one shard, depth by depth; those at its edges have a name, and all turns of its edges follow."""
    ids, lengths, common, last = shard.ids, shard.lengths, shard.common, len(shard.ids) - 1
    rows = np.arange(last + 1)
    shared = shard.bytes_of(rows, np.maximum(common, 0))
    ends_leaf = np.concatenate((common[1:] < lengths[:-1], [True]))
    # turns that each row has in common with the first and the last one
    with_first = np.minimum.accumulate(np.concatenate((lengths[:1], common[1:])))
    with_last = np.minimum.accumulate(np.concatenate((lengths[-1:], common[:0:-1])))[::-1]
    first_names, last_names = _names(shard.path(0)[0]), _names(shard.path(last)[0])
    parents, empty = np.zeros(last + 1, np.int64), _digest(ids[:0])

    def edge_names(at: np.ndarray, depth: int) -> np.ndarray | list[None]:
        """Names of the nodes of rows ``at``, None unless they hold the first or the last row of the shard."""
        names = np.full(len(at), None, object)
        if depth < len(last_names):
            names[with_last[at] >= depth] = int(last_names[depth])
        if depth < len(first_names):
            names[with_first[at] >= depth] = int(first_names[depth])
        return names

    for depth in range(int(lengths.max()) + 1):
        rows = rows[lengths[rows] >= depth]
        begins = np.flatnonzero(common[rows] < depth)
        at, sums = rows[begins], lambda values: np.add.reduceat(values.astype(np.int64), begins)
        n_convs = np.diff(begins, append=len(rows))
        smallest = np.minimum.reduceat(ids[rows], begins)
        names = edge_names(at, depth)
        ends, digests = sums(lengths[rows] == depth), np.full(len(at), empty, object)
        for i in np.flatnonzero((ends > 0) | pd.notna(names)):
            members = ids[at[i] : at[i] + ends[i]]
            digests[i] = _digest(members) if names[i] is None else ",".join(map(str, members.tolist()))
        yield {
            "shard": np.full(len(at), number), "kind": np.where(pd.isna(names), "whole", "part").tolist(),
            "conv_id": smallest, "depth": np.full(len(at), depth), "parent_conv_id": parents[at], "n_convs": n_convs,
            "n_children": sums((lengths[rows] > depth) & (common[rows] <= depth)),
            "n_leaves": sums(ends_leaf[rows]), "shared": sums(shared[rows]) - shared[at],
            "above": shard.bytes_of(at, np.full(len(at), max(depth - 1, 0))), "ends": digests,
            "node": names, "parent_node": edge_names(at, depth - 1) if depth else np.full(len(at), None, object),
        }
        parents[rows] = np.repeat(smallest, n_convs)
    (first, first_sizes), (end, end_sizes) = shard.path(0), shard.path(last)
    yield {"shard": [number] * 2, "kind": ["first", "last"], "turns": [first, end], "sizes": [first_sizes, end_sizes]}


def _seams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What the parts of a node lack where one shard meets the next, from the edges of all shards in order."""
    before = None
    for batch in batches:
        for kind, shard, turns, sizes in zip(batch["kind"], batch["shard"], batch["turns"], batch["sizes"]):
            if kind == "first" and before is not None:
                size = min(len(before), len(turns))
                common = int(np.argmin(np.append(before[:size] == turns[:size], False)))
                depth = np.arange(common + 1)
                yield pd.DataFrame({
                    "shard": shard, "node": _names(turns[:common]), "depth": depth, "n_convs": 0, "above": 0, "ends": "",
                    # the child that both have was counted twice, and so was a leaf that goes on
                    "n_children": np.where(depth < common, -1, 0), "n_leaves": -int(common == len(before)),
                    "shared": int(sizes[:common].sum()),
                })
            before = turns


def _joined_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each node from its parts, which come one after another in the order of their shards."""
    node, digest, listed, schema = None, hashlib.sha256(), False, _arrow_schema(_PARTS)

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends": digest.hexdigest()}], schema)

    for batch in batches:
        for part in batch.to_pylist():
            if node is None or part["node"] != node["node"]:
                if node is not None:
                    yield finished()
                node, digest, listed = part, hashlib.sha256(), False
            else:
                for name in ("n_convs", "n_children", "n_leaves", "shared"):
                    node[name] += part[name]
                for name, choose in (("above", max), ("conv_id", min), ("parent_node", min)):
                    node[name] = choose((v for v in (node[name], part[name]) if v is not None), default=None)
            if part["ends"]:
                digest.update(("," if listed else "").encode() + part["ends"].encode())
                listed = True
    if node is not None:
        yield finished()


def turn_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each node of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node stands for a distinct beginning of conversations, from the root of
    none of their turns on.  ``conv_id`` is the smallest of its ``n_convs``
    conversations, ``parent_conv_id`` that of its parent, ``n_leaves`` the number
    of nodes below it, or itself, without ``n_children``.  ``saved_bytes`` is the
    size of all text in it and below that conversations repeat: what a cache of
    beginnings saves.  ``ends_sha256`` is a digest of the ids, in order and with
    commas, of the conversations that end there.

    Turns stand in the order of ``turn``, NULL first, and equal ones in one that
    depends on their content alone.  A NULL role or text counts as empty.
    Conversations without turns are known only from the table ``conversations``.
    Rows without a ``conv_id`` belong to none and are left out.  Without any
    conversation there is no node.  Turns are told apart by a 64-bit hash.
    """
    work = Workspace(turns.sparkSession, "turn-trie")
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    hashed = F.greatest(F.xxhash64(role, text), F.lit(_PAD + 1))
    listed = turns.select("conv_id", F.struct("turn", hashed.alias("id"), F.octet_length(text).cast("long").alias("size")).alias("turn"))
    if conversations is not None:
        listed = listed.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    paths = work.save(
        listed.where("conv_id IS NOT NULL")
        .groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select("conv_id", F.col("turns.id").alias("turns"), F.col("turns.size").alias("sizes"))
    )
    all_turns = paths.agg(F.sum(F.size("turns"))).first()[0] or 0
    shards = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-all_turns // shard_turns))

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        batches = [batch for batch in batches if batch.num_rows]
        if batches:
            table = pa.Table.from_batches(batches).combine_chunks()
            lengths = table["turns"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            flat = [np.append(table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False), 0) for name in ("turns", "sizes")]
            yield from _shard_nodes(table["shard"][0].as_py(), _Shard(table["conv_id"].to_numpy(), lengths, flat[0], flat[1][:-1]))

    def as_arrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in nodes(batches):
            size = len(columns["shard"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in fields], schema=fields
            )

    fields = _arrow_schema(_NODES)
    # equal conversations are told apart by their ids, so that many of them still spread over all shards
    found = work.save(
        paths.repartitionByRange(shards, "turns", "conv_id").withColumn("shard", F.spark_partition_id()).mapInArrow(as_arrow, _NODES)
    )
    edges = found.where("kind IN ('first', 'last')").select("shard", "kind", "turns", "sizes")
    seams = edges.repartition(1).sortWithinPartitions("shard", "kind").mapInPandas(_seams, f"shard int, {_SEAM}")
    parts = found.where("kind = 'part'").unionByName(seams, allowMissingColumns=True)
    joined = work.save(
        parts.select("shard", *_arrow_schema(_PARTS).names).repartition("node").sortWithinPartitions("node", "shard")
        .mapInArrow(_joined_parts, _PARTS)
    )
    parents = bounded_broadcast(joined.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("joined_parent")))
    return (
        found.where("kind = 'whole'").unionByName(joined, allowMissingColumns=True)
        .join(parents, "parent_node", "left")
        .select(
            "conv_id", "depth", F.coalesce("joined_parent", F.when(F.col("depth") > 0, F.col("parent_conv_id"))).alias("parent_conv_id"),
            "n_convs", "n_children", "n_leaves",
            (F.col("shared") - (F.col("n_convs") - 1) * F.col("above")).alias("saved_bytes"),
            F.col("ends").alias("ends_sha256"),
        )
    )
