"""Helpers for normalising and matching text labels."""

import re
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    contains,
    lit,
    lower,
    translate,
    when,
)

from funnelworks.functions.columns import ColumnOrName, as_column


def normalize_label(label: ColumnOrName, default: str) -> Column:
    """Lowercase a label without trimming it, and replace null with ``default``."""
    return coalesce(lower(label), lit(default))


def concat_labels(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Concatenate two labels as ``first : second``. Return null if either is null."""
    return concat(first, lit(" : "), as_column(second).cast("string"))


def contains_text(
    text: ColumnOrName, substring: ColumnOrName, unless: ColumnOrName | None = None
) -> Column:
    """Check for a case-sensitive substring, excluding texts that also contain a non-null ``unless``."""
    has_substring = contains(text, substring)
    return (
        has_substring
        if unless is None
        else has_substring & ~contains(text, unless).eqNullSafe(True)
    )


def matches_any(text: ColumnOrName, patterns: Iterable[str]) -> Column:
    """Check whether the text matches any of the LIKE patterns, ignoring case."""
    return reduce(or_, map(as_column(text).ilike, patterns), lit(False))


def escape_like_pattern(text: str) -> str:
    """Escape LIKE wildcards and backslashes so the text matches literally."""
    return re.sub(r"[%_\\]", r"\\\g<0>", text)


def request_key(title: ColumnOrName) -> Column:
    """Build a lookup key from a title: remove line feeds, replace spaces with ``+`` and escape nothing else."""
    return translate(title, " \n", "+")


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    return array_compact(
        array(*[when(condition, label) for label, condition in conditions.items()])
    )
