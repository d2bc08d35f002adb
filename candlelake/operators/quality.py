"""Evaluate data quality rules. A suite runs as a single aggregation, regardless of the number of rules."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, inline

# Weight of each severity level in the quality score.
LEVEL_WEIGHTS = {"CRITICAL": 4, "ERROR": 3, "WARNING": 2, "INFO": 1}


@dataclass(frozen=True)
class Rule:
    """A row-level data quality check, defined by its violation condition.

    Attributes:
        offence: SQL predicate that is true for a violating row; null is not a violation.
        reads: Columns the predicate uses that may be missing from the input. Missing ones are treated as null.
        tolerance_percent: Maximum percentage of violating rows allowed. At 100 the rule only counts violations.
        quiet: Whether to exclude the rule from the results and the score when it passes.
    """

    name: str
    kind: str
    level: str
    offence: str
    reads: tuple[str, ...] = ()
    tolerance_percent: int = 0
    quiet: bool = False


def evaluate_rules(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate `rules` per group, or over the whole DataFrame if `by` is empty.

    Returns the `by` columns and:
        total_records: The number of rows.
        offences: A struct with each rule's violation count.
        results: An array with the name, type, level, violation count and pass/fail status of each reported rule.
        failed_rules: The number of rules that failed.
        quality_score: The weighted fraction of reported rules that passed; 0 for empty input.
    """
    missing_columns = sorted(
        {name for rule in rules for name in rule.reads}.difference(df.columns)
    )
    violation_counts = (
        expr(f"count_if({rule.offence}) AS {rule.name}") for rule in rules
    )
    padded = df.selectExpr("*", *(f"null AS {name}" for name in missing_columns))
    aggregated = padded.groupBy(*by).agg(
        count("*").alias("total_records"), *violation_counts
    )
    results = ", ".join(
        f"if({_rule_reported_sql(rule)}, {_rule_result_sql(rule)}, null)"
        for rule in rules
    )
    passed_weight = " + ".join(
        f"if({_rule_failed_sql(r)}, 0, {LEVEL_WEIGHTS[r.level]})"
        for r in rules
        if not r.quiet
    )
    reported_weight = " + ".join(
        f"if({_rule_reported_sql(r)}, {LEVEL_WEIGHTS[r.level]}, 0)" for r in rules
    )
    return aggregated.selectExpr(
        *by,
        "total_records",
        f"struct({', '.join(rule.name for rule in rules)}) AS offences",
        f"array_compact(array({results})) AS results",
        " + ".join(f"bigint({_rule_failed_sql(rule)})" for rule in rules)
        + " AS failed_rules",
        f"coalesce(try_divide({passed_weight or 0}, {reported_weight}), 0) AS quality_score",
    )


def explode_rule_results(evaluation: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Explode the output of `evaluate_rules` to one row per group and reported rule, with the group's score."""
    return evaluation.select(*by, inline("results"), "quality_score")


def summary(evaluation: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Summarize the output of `evaluate_rules` per group: failures by level, affected records and score."""
    failures_by_level = (
        _sum_over_rules_sql(f"int(NOT rule.passed AND rule.rule_level = '{level}')")
        + f" AS {level.lower()}_failures"
        for level in LEVEL_WEIGHTS
    )
    return evaluation.selectExpr(
        *by,
        "total_records",
        "bigint(size(results)) AS listed_rules",
        "failed_rules",
        *failures_by_level,
        f"{_sum_over_rules_sql('if(rule.passed, 0, rule.affected_records)')} AS affected_records",
        "quality_score",
    )


def _rule_failed_sql(rule: Rule) -> str:
    max_violations = (
        f"total_records * {rule.tolerance_percent} / 100"
        if rule.tolerance_percent
        else 0
    )
    return f"{rule.name} > {max_violations}"


def _rule_reported_sql(rule: Rule) -> str:
    return _rule_failed_sql(rule) if rule.quiet else "total_records > 0"


def _rule_result_sql(rule: Rule) -> str:
    return (
        f"struct('{rule.name}' AS rule_name, '{rule.kind}' AS rule_type, '{rule.level}' AS rule_level, "
        f"{rule.name} AS affected_records, NOT {_rule_failed_sql(rule)} AS passed)"
    )


def _sum_over_rules_sql(per_rule_sql: str) -> str:
    return f"aggregate(results, 0L, (total, rule) -> total + {per_rule_sql})"
