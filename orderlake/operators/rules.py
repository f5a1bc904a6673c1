"""Row validation by named rules.

A rule set maps each failure reason to the condition that a valid row must meet. A null condition
counts as a failure. Failures are reported in mapping order.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat_ws, when

from orderlake.operators.frames import all_of

Rules = Mapping[str, Column]


def passes(rules: Rules) -> Column:
    """Return whether a row passes every rule; never null."""
    return all_of(rules.values()).eqNullSafe(True)


def apply_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Filter to rows that pass every rule. Simple predicates are pushed down to the scan."""
    return df.filter(all_of(rules.values()))


def first_failed_rule(rules: Rules) -> Column:
    """Return the name of the first rule a row fails, or null for a valid row."""
    return coalesce(*_rule_failure_columns(rules))


def all_failed_rules(rules: Rules) -> Column:
    """Return the comma-separated names of all rules a row fails."""
    return concat_ws(",", *_rule_failure_columns(rules))


def _rule_failure_columns(rules: Rules) -> list[Column]:
    return [
        when(~condition.eqNullSafe(True), name) for name, condition in rules.items()
    ]
