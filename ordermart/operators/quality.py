"""Data-quality rules evaluated as fused aggregates.

A rule is a plain value: a name, a severity, a label for the report's details
and an aggregate Column that yields its violation count.  All rules of one
table run in a single aggregation (one scan, partial aggregation before the
shuffle), and the result is unpivoted into one row per rule.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FAIL, WARN, PASS = "FAIL", "WARN", "PASS"


@dataclass(frozen=True)
class Rule:
    name: str
    measure: Column
    label: str = "violations"
    severity: str = FAIL


def rows_where(predicate: Column) -> Column:
    """Violation count: rows where ``predicate`` holds (a NULL predicate is not a violation)."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def any_of(*preds: Column) -> Column:
    return reduce(lambda a, b: a | b, preds)


def null_or_blank(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (F.trim(col) == "")


def null_or_below(c: str, bound: float | int = 0, strict: bool = True) -> Column:
    return F.col(c).isNull() | ((F.col(c) < bound) if strict else (F.col(c) <= bound))


def outside(c: str, values: Sequence[str]) -> Column:
    """NULL or not one of ``values`` (exact, case-sensitive, untrimmed)."""
    return F.col(c).isNull() | ~F.col(c).isin(list(values))


def surplus_rows(key: str) -> Column:
    """Rows beyond the first per stored key value, ignoring NULL and blank keys."""
    valid = ~null_or_blank(key)
    return F.count_if(valid) - F.count_distinct(F.when(valid, F.col(key)))


def evaluate(df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()) -> DataFrame:
    """One row per rule, and per group of ``by``: check_name, severity, label, violation_count (one aggregate over ``df``)."""
    agg = df.groupBy(*by).agg(*[r.measure.cast("bigint").alias(f"_r{i}") for i, r in enumerate(rules)])
    entries = [F.struct(F.lit(r.name).alias("check_name"), F.lit(r.severity).alias("severity"),
                        F.lit(r.label).alias("label"), F.col(f"_r{i}").alias("violation_count"))
               for i, r in enumerate(rules)]
    return agg.select(*by, F.inline(F.array(*entries)))


def row_count_check(df: DataFrame, name: str) -> DataFrame:
    """check_name, row_count and violation_count (1 when the table is empty)."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("check_name"), "row_count",
        F.when(F.col("row_count") == 0, 1).otherwise(0).cast("bigint").alias("violation_count"))


def count_check(df: DataFrame, name: str, label: str = "violations", severity: str = FAIL) -> DataFrame:
    """A check whose violation count is the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("violation_count")).select(
        F.lit(name).alias("check_name"), F.lit(severity).alias("severity"), F.lit(label).alias("label"),
        "violation_count")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def status_of(violations: Column, severity: Column) -> Column:
    return F.when(violations == 0, F.lit(PASS)).otherwise(severity)


def order_report(report: DataFrame) -> DataFrame:
    """Number report rows: FAIL first, then WARN, then PASS; ties by check name."""
    rank = F.when(F.col("status") == FAIL, 0).when(F.col("status") == WARN, 1).otherwise(2)
    w = Window.orderBy(rank, F.col("check_name"))
    return report.withColumn("position", F.row_number().over(w).cast("int"))


def gate(report: DataFrame, fail_on_warn: bool = False) -> DataFrame:
    """Failed and warned check counts and the exit code: 1 on a failure, 2 on a warning if asked, else 0."""
    agg = report.agg(F.count_if(F.col("status") == FAIL).alias("failed_checks"),
                     F.count_if(F.col("status") == WARN).alias("warned_checks"))
    code = (F.when(F.col("failed_checks") > 0, 1)
            .when(F.lit(fail_on_warn) & (F.col("warned_checks") > 0), 2).otherwise(0))
    return agg.select("failed_checks", "warned_checks", code.cast("int").alias("exit_code"))


def test_status(failures: Column) -> Column:
    return F.when(failures == 0, F.lit("pass")).otherwise(F.lit("fail"))
