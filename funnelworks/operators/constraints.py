"""Unique key, not-null and length constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    btrim,
    coalesce,
    col,
    count,
    isnull,
    lit,
    when,
)

from funnelworks.functions.labels import matching_labels


class ConstraintViolation(ValueError):
    """Raised when rows about to be written violate a constraint."""


def required_text_rules(
    column: str, max_length: int | None = None
) -> dict[str, Column]:
    """Return violation conditions by label for a required text column, ignoring surrounding whitespace."""
    length = F.length(btrim(column, lit(" \t\r\n")))
    rules = {"null_text": isnull(column), "blank_text": length == 0}
    return rules if max_length is None else rules | {"too_long": length > max_length}


def not_null_rules(columns: Sequence[str]) -> dict[str, Column]:
    return {f"null_{column}": isnull(column) for column in columns}


def passes_rules(rules: Mapping[str, Column]) -> Column:
    """Return a non-null boolean column that is true when a row violates none of the rules."""
    return coalesce(*[when(violated, False) for violated in rules.values()], lit(True))


def find_constraint_violations(
    df: DataFrame,
    keys: Sequence[str],
    rules: Mapping[str, Column],
    context: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key that is duplicated or violates a rule, with its ``copies`` and ``violations``."""
    rule_flags = [
        bool_or(violated).alias(f"_{label}") for label, violated in rules.items()
    ]
    context_aggs = [F.min(name).alias(name) for name in context]
    per_key = df.groupBy(*keys).agg(
        *context_aggs, count("*").alias("copies"), *rule_flags
    )
    key_rules = {"duplicate_key": col("copies") > 1} | {
        label: col(f"_{label}") for label in rules
    }
    violations = array_join(matching_labels(key_rules), ",").alias("violations")
    return per_key.where(~passes_rules(key_rules)).select(
        *keys, *context, "copies", violations
    )


def enforce_constraints(
    df: DataFrame, keys: Sequence[str], rules: Mapping[str, Column]
) -> None:
    """Raise ``ConstraintViolation`` with a few examples if any key is duplicated or any row violates a rule."""
    examples = find_constraint_violations(df, keys, rules).take(3)
    if examples:
        raise ConstraintViolation(
            f"rows break constraints, such as {[row.asDict() for row in examples]}"
        )
