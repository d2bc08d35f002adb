"""Run data quality checks and report the results."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from candlelake.operators import quality
from candlelake.operators.quality_rules import invalid_symbols
from candlelake.workspace import materialize

logger = logging.getLogger(__name__)

MAX_EXAMPLES = 10


@dataclass(frozen=True)
class QualityReport:
    """Per-rule results, metrics from `quality.summary`, and examples of malformed symbols."""

    rules: DataFrame
    summary: dict[str, float]
    invalid_symbols: list[str | None]


def inspect_table(df: DataFrame, rules: Sequence[quality.Rule]) -> QualityReport:
    """Evaluate quality rules over the whole table."""
    results = materialize(quality.evaluate_rules(df, rules))
    examples = invalid_symbols(df).orderBy("symbol").take(MAX_EXAMPLES)
    report = QualityReport(
        quality.explode_rule_results(results),
        quality.summary(results).first().asDict(),
        [row.symbol for row in examples],
    )
    logger.info(
        "quality: %s; invalid symbols: %s", report.summary, report.invalid_symbols
    )
    return report


def inspect_groups(
    df: DataFrame, rules: Sequence[quality.Rule], by: Sequence[str]
) -> DataFrame:
    """Run `quality.evaluate_rules` per group and log each rule's violation count, even if the rule passed."""
    results = materialize(quality.evaluate_rules(df, rules, by))
    violation_counts = results.selectExpr(
        *(f"sum(offences.{rule.name}) AS {rule.name}" for rule in rules)
    )
    logger.info("offending rows per rule: %s", violation_counts.first().asDict())
    return results
