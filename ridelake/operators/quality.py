"""Data-quality checks.

A check counts failures in a table and passes at zero.  Row checks of one
table (not-null, non-negative, positive) are answered together in a single
aggregation pass; key checks (unique, accepted values, unique combinations,
custom SQL) each run one partially aggregated shuffle.  Only the per-check
counts reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "table_name string, check_name string, column_name string, failures bigint, passed boolean"


@dataclass(frozen=True)
class Check:
    """One declared check on one table.

    Row checks carry ``failing_row``, which builds a condition true on each
    failing row (built lazily, so checks can be declared before a session exists).
    Key checks carry ``failing_keys``, which maps the table to one row per
    failure.
    """

    table_name: str
    check_name: str
    column_name: str
    failing_row: Callable[[], Column] | None = field(default=None, compare=False)
    failing_keys: Callable[[DataFrame], DataFrame] | None = field(default=None, compare=False)


def not_null(table: str, column: str) -> Check:
    """Fails on every NULL row."""
    return Check(table, "not_null", column, failing_row=lambda: F.col(column).isNull())


def non_negative(table: str, column: str) -> Check:
    """Fails on every value below 0; NULL passes."""
    return Check(table, "non_negative", column, failing_row=lambda: F.col(column) < 0)


def positive(table: str, column: str) -> Check:
    """Fails on every value at or below 0; NULL passes."""
    return Check(table, "positive", column, failing_row=lambda: F.col(column) <= 0)


def unique(table: str, column: str) -> Check:
    """Fails once per non-NULL value that occurs twice or more."""
    return Check(
        table,
        "unique",
        column,
        failing_keys=lambda df: df.where(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .where("count > 1"),
    )


def accepted_values(table: str, column: str, values: Sequence[object]) -> Check:
    """Fails once per distinct non-NULL value outside ``values``."""
    vals = list(values)
    return Check(
        table,
        "accepted_values",
        column,
        failing_keys=lambda df: df.where(F.col(column).isNotNull() & ~F.col(column).isin(vals))
        .select(column)
        .distinct(),
    )


def unique_combination(table: str, columns: Sequence[str]) -> Check:
    """Fails once per combination of ``columns`` that occurs twice or more."""
    cols = list(columns)
    return Check(
        table,
        "unique_combination",
        ",".join(cols),
        failing_keys=lambda df: df.groupBy(*cols).count().where("count > 1"),
    )


def custom_sql(table: str, name: str, column: str, query: str) -> Check:
    """A check written as SQL over ``{this}`` that returns one failure row each."""
    return Check(
        table,
        name,
        column,
        failing_keys=lambda df: df.sparkSession.sql(query, this=df),
    )


@dataclass
class CheckReport:
    """Outcome of a set of checks: one row per check, and the overall verdict."""

    frame: DataFrame
    rows: list

    @property
    def passed(self) -> bool:
        return all(r["passed"] for r in self.rows)

    @property
    def failed_checks(self) -> list[str]:
        return [f"{r['table_name']}.{r['check_name']}({r['column_name']})" for r in self.rows if not r["passed"]]


class QualityCheckFailed(RuntimeError):
    """Raised by jobs told to stop when a check fails."""


def _row_check_counts(table: str, df: DataFrame, checks: list[Check]) -> DataFrame:
    counts = df.agg(*[F.count_if(c.failing_row()).alias(f"_c{i}") for i, c in enumerate(checks)])
    entries = [
        F.struct(
            F.lit(c.table_name).alias("table_name"),
            F.lit(c.check_name).alias("check_name"),
            F.lit(c.column_name).alias("column_name"),
            F.col(f"_c{i}").cast("bigint").alias("failures"),
            F.lit(i).alias("_order"),
        )
        for i, c in enumerate(checks)
    ]
    return counts.select(F.inline(F.array(*entries)))


def run_checks(spark: SparkSession, tables: dict[str, DataFrame], checks: Sequence[Check]) -> CheckReport:
    """Run ``checks`` against ``tables`` (by table name) and collect the counts."""
    parts: list[DataFrame] = []
    order = {id(c): i for i, c in enumerate(checks)}
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        if c.failing_row is not None:
            by_table.setdefault(c.table_name, []).append(c)
    for table, row_checks in by_table.items():
        part = _row_check_counts(table, tables[table], row_checks)
        remap = F.create_map(
            *[x for i, c in enumerate(row_checks) for x in (F.lit(i), F.lit(order[id(c)]))]
        )
        parts.append(part.withColumn("_order", remap[F.col("_order")]))
    for c in checks:
        if c.failing_keys is not None:
            failing = c.failing_keys(tables[c.table_name])
            parts.append(
                failing.agg(F.count(F.lit(1)).alias("failures")).select(
                    F.lit(c.table_name).alias("table_name"),
                    F.lit(c.check_name).alias("check_name"),
                    F.lit(c.column_name).alias("column_name"),
                    F.col("failures").cast("bigint"),
                    F.lit(order[id(c)]).alias("_order"),
                )
            )
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    rows = sorted(combined.collect(), key=lambda r: r["_order"])
    data = [
        (r["table_name"], r["check_name"], r["column_name"], r["failures"], r["failures"] == 0)
        for r in rows
    ]
    frame = spark.createDataFrame(data, REPORT_SCHEMA)
    return CheckReport(frame=frame, rows=[dict(zip(["table_name", "check_name", "column_name", "failures", "passed"], d)) for d in data])
