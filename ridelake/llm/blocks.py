"""Comparing all members of a group with each other, in blocks of bounded size.

A group of near copies can hold a large share of all rows.  Its members are
dealt into blocks, and each pair of blocks is compared in one step of one task,
so no task ever holds a whole group, and pairs never become rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of one group after another, from batches that are sorted by ``keys``."""
    rest = None
    for batch in batches:
        if batch.empty:
            continue
        frame = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        columns = {name: frame[name].to_numpy() for name in frame.columns}
        new = np.zeros(len(frame), bool)
        for key in keys:
            new[1:] |= columns[key][1:] != columns[key][:-1]
        starts = [0, *np.flatnonzero(new)]
        for start, end in zip(starts, starts[1:]):
            yield {name: values[start:end] for name, values in columns.items()}
        rest = frame.iloc[starts[-1] :]
    if rest is not None:
        yield {name: rest[name].to_numpy() for name in rest.columns}


def compare_within_groups(
    rows: DataFrame,
    keys: Sequence[str],
    member: str,
    size: Column,
    capacity: int,
    compare: Callable[[dict[str, np.ndarray], np.ndarray], pd.DataFrame | None],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to every pair of blocks of every group with two members or more.

    A block holds members of a total ``size`` of about ``capacity``.
    ``compare(columns, second)`` gets the members of one or two blocks;
    ``second`` marks those of the other block, and is all false where a block
    meets itself.  Of two blocks only pairs across them are new.
    """
    keys = list(keys)
    blocks = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_members"), F.sum(size.cast("double")).alias("_size"))
        .where("_members > 1")
        .select(*keys, F.ceil(F.greatest(F.col("_size") / capacity, F.lit(1.0))).cast("int").alias("_blocks"))
    )
    own, other = F.col("_own"), F.col("_other")
    dealt = (
        rows.join(blocks, keys)
        .withColumn("_own", F.pmod(F.xxhash64(member, F.lit(11)), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("_low", F.least(own, other))
        .withColumn("_high", F.greatest(own, other))
        .drop("_blocks", "_other")
    )
    meeting = [*keys, "_low", "_high"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _whole_groups(batches, meeting):
            second = (group["_own"] == group["_high"]) & (group["_low"] != group["_high"])
            if len(second) > 1 and (result := compare(group, second)) is not None:
                yield result

    return dealt.repartition(*meeting).sortWithinPartitions(*meeting).mapInPandas(run, schema)


def new_pairs(second: np.ndarray) -> np.ndarray:
    """Matrix of the pairs that a comparison step is there for, each pair in both directions."""
    if second.any():
        return second[:, None] != second[None, :]
    return ~np.eye(len(second), dtype=bool)


def local_roots(linked: np.ndarray, members: np.ndarray) -> np.ndarray:
    """For each member the smallest member that it reaches over the symmetric matrix ``linked``."""
    order = np.argsort(members, kind="stable")
    reach = linked[np.ix_(order, order)]
    np.fill_diagonal(reach, True)
    roots = np.full(len(members), -1)
    for start in range(len(members)):
        if roots[start] >= 0:
            continue
        found = reach[start].copy()
        frontier = found
        while frontier.any():
            wider = found | reach[frontier].any(axis=0)
            frontier = wider & ~found
            found = wider
        roots[found] = start
    result = np.empty_like(members)
    result[order] = members[order][roots]
    return result
