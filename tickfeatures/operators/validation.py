"""Range checks of feature values.

A check names one column and inclusive bounds; a null bound is open and a
check without a column checks nothing.  Null values are skipped, not counted
as violations, and a report never removes a row: callers write every row and
keep the report beside it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tickfeatures.config import RangeCheck
from tickfeatures.operators.joins import small_side

CHECKABLE = ("price_avg", "price_max", "price_min")


def outside(value: Column, lo: Column, hi: Column) -> Column:
    """True when a non-null ``value`` breaks a bound; null bounds are open."""
    below = lo.isNotNull() & (value < lo)
    above = hi.isNotNull() & (value > hi)
    return value.isNotNull() & (below | above)


def range_report(features: DataFrame, check: RangeCheck, group: Sequence[str] = ("fg_name",)) -> DataFrame:
    """``rows, null_values, violations, success`` per group for one fixed check."""
    v = F.col(check.column)
    bad = outside(v, F.lit(check.min_value).cast("double"), F.lit(check.max_value).cast("double"))
    return features.groupBy(*group).agg(
        F.count("*").alias("rows"),
        F.count_if(v.isNull()).alias("null_values"),
        F.count_if(bad).alias("violations"),
    ).withColumn("success", F.col("violations") == 0)


def check_counts(check: RangeCheck) -> list[Column]:
    """The aggregates ``rows``, ``null_values`` and ``violations`` of one check, which may name no column."""
    v = F.col(check.column) if check.column else F.lit(None).cast("double")
    bad = outside(v.cast("double"), F.lit(check.min_value).cast("double"), F.lit(check.max_value).cast("double"))
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("null_values"),
        F.count_if(bad).alias("violations"),
    ]


def counted(rows: DataFrame, name: str | Observation, check: RangeCheck) -> DataFrame:
    """``rows`` as they are, with ``rows``, ``null_values`` and ``violations`` of the check observed while they are written."""
    return rows.observe(name, *check_counts(check))


def spec_checked_value(check_column: Column) -> Column:
    """The value a spec's ``expect_column`` points at, or null."""
    out = F.lit(None).cast("double")
    for c in reversed(CHECKABLE):
        out = F.when(check_column == c, F.col(c).cast("double")).otherwise(out)
    return out


def report_by_spec(
    features: DataFrame,
    specs: DataFrame,
    group: Sequence[str] = ("fg_name", "fg_version"),
) -> DataFrame:
    """Check each row against the spec of its ``(fg_name, fg_version)``.

    Returns ``*group, rows, checked, violations, success``.  A group without
    a spec row has null ``checked``, ``violations`` and ``success``; a spec
    without a check column has zero checked and zero violations.
    """
    s = specs.select(
        "fg_name", "fg_version", "expect_column", "expect_min", "expect_max", F.lit(True).alias("_has_spec")
    )
    joined = features.join(small_side(s), ["fg_name", "fg_version"], "left")
    v = spec_checked_value(F.col("expect_column"))
    bad = outside(v, F.col("expect_min"), F.col("expect_max"))
    agg = joined.groupBy(*group).agg(
        F.count("*").alias("rows"),
        F.count_if(v.isNotNull()).alias("_checked"),
        F.count_if(bad).alias("_violations"),
        F.max("_has_spec").alias("_has_spec"),
    )
    has = F.col("_has_spec").isNotNull()
    return agg.select(
        *group, "rows",
        F.when(has, F.col("_checked")).alias("checked"),
        F.when(has, F.col("_violations")).alias("violations"),
        F.when(has, F.col("_violations") == 0).alias("success"),
    )
