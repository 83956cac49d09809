"""Named data-quality rules: keep rows passing every rule, count the failures.

A rule set maps a rule name to a SQL predicate. A row passes a rule only when the
predicate is true; NULL counts as failure, as in a ``WHERE`` clause.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rules = Mapping[str, str]

ALL_RULES = "all"
ALL_RULES_PREDICATE = "all rules"


def rule_passes(predicate: str) -> Column:
    """True when the predicate is true; NULL becomes False."""
    return F.coalesce(F.expr(predicate), F.lit(False))


def all_rules_pass(rules: Rules) -> Column:
    cond = F.lit(True)
    for predicate in rules.values():
        cond = cond & rule_passes(predicate)
    return cond


def keep_passing(df: DataFrame, rules: Rules) -> DataFrame:
    """Rows for which every rule is true."""
    return df.where(all_rules_pass(rules))


def failure_metrics(rules: Rules) -> list[Column]:
    """Aggregate columns counting failures per rule and overall."""
    metrics = [F.count_if(~rule_passes(p)).alias(name) for name, p in rules.items()]
    metrics.append(F.count_if(~all_rules_pass(rules)).alias(ALL_RULES))
    return metrics


def violation_counts(df: DataFrame, rules: Rules) -> DataFrame:
    """One row per rule (rule, predicate, failed_rows) plus an ``all`` row counting
    rows failing at least one rule. A single aggregation pass over ``df``."""
    agg = df.agg(*failure_metrics(rules))
    entries = [
        F.struct(F.lit(name).alias("rule"), F.lit(p).alias("predicate"), F.col(name).alias("failed_rows"))
        for name, p in rules.items()
    ]
    entries.append(
        F.struct(
            F.lit(ALL_RULES).alias("rule"),
            F.lit(ALL_RULES_PREDICATE).alias("predicate"),
            F.col(ALL_RULES).alias("failed_rows"),
        )
    )
    return agg.select(F.inline(F.array(*entries))).select(
        "rule", "predicate", F.col("failed_rows").cast("bigint")
    )
