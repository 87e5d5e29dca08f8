"""Row checks that must hold before anything is written.

A check is a named violation predicate.  ``guard`` turns a set of them into a
filter that raises inside the job, so a build fails lazily without an extra
pass; ``count_violations`` reports them all in one aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """A rule over one column: ``violation`` is true for a failing row."""

    table: str
    column: str
    rule: str
    violation: Column

    @property
    def label(self) -> str:
        return f"{self.table}.{self.column} fails rule '{self.rule}'"


def is_null(col: str) -> Column:
    return F.col(col).isNull()


def out_of_range(col: str, low: int, high: int) -> Column:
    """Non-NULL and outside ``[low, high]``; NULL is left to the null rule."""
    c = F.col(col)
    return c.isNotNull() & ((c < low) | (c > high))


def guard(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Fail the job at the first violating row; otherwise pass rows through."""
    if not checks:
        return df
    cond = None
    for check in checks:
        err = F.raise_error(F.lit(f"validation failed: {check.label}"))
        cond = F.when(check.violation, err) if cond is None else cond.when(check.violation, err)
    return df.where(cond.otherwise(F.lit(True)))


def count_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One row per check with its violation count, from a single aggregate."""
    if not checks:
        raise ValueError("no checks given")
    counts = df.agg(*[F.count_if(c.violation).alias(f"c{i}") for i, c in enumerate(checks)])
    stack = ", ".join(f"'{c.table}', '{c.column}', '{c.rule}', c{i}" for i, c in enumerate(checks))
    return counts.selectExpr(
        f"stack({len(checks)}, {stack}) AS (table_name, column_name, rule, violations)")
