"""Add-on feature parsing and change detection for plan history rows.

A row's add-ons are encoded as two bitsets in catalog order: ``held`` and its subset ``free``. Two integers are far
cheaper to shuffle and compare than the JSON string or one flag per feature.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    inline_outer,
    lit,
    posexplode,
    reverse,
    struct,
    when,
    zeroifnull,
)

from funnelworks.functions.labels import contains_text
from funnelworks.functions.payloads import parse_json_objects
from funnelworks.operators.sequences import SLICE_COLUMN, SkewSlicer
from funnelworks.plans.subscriptions.events import HISTORY_ORDER
from funnelworks.rules import FEATURE_NAMES, RULES, Rules

# Legacy substring matching quirks: one feature is never treated as free, and another is masked by a longer name.
_NEVER_FREE_BY_SUBSTRING = "tags_report"
_HIDDEN_BY_SUBSTRING = ("intercom", "mobile_intercom_support")


@dataclass(frozen=True)
class FeatureCatalog:
    """The known features, and those excluded from change reporting."""

    names: tuple[str, ...] = FEATURE_NAMES
    untracked: tuple[str, ...] = RULES.untracked_features

    def __post_init__(self) -> None:
        if not 0 < len(self.names) < 64 or not all(
            name.isidentifier() for name in self.names
        ):
            raise ValueError(
                "a catalog has 1 to 63 features, named with letters, digits and underscores"
            )
        if len({name.lower() for name in self.names}) < len(self.names):
            raise ValueError("a catalog lists each feature once")

    @classmethod
    def of(cls, rules: Rules) -> "FeatureCatalog":
        return cls(rules.features, rules.untracked_features)

    def bits(self, names: Sequence[str]) -> int:
        return sum(1 << bit for bit, name in enumerate(self.names) if name in names)

    def changed_bits(self, prefix: str = "") -> str:
        """Return SQL for the bitset of tracked features that differ from ``previous`` and are not currently free.

        ``prefix`` is prepended to the ``held`` and ``free`` column names.
        """
        diff_sql = f"({prefix}held ^ previous.{prefix}held) | ({prefix}free ^ previous.{prefix}free)"
        return (
            f"coalesce(({diff_sql}) & ~{prefix}free & ~{self.bits(self.untracked)}L, 0)"
        )

    def as_array(self) -> Column:
        return expr(f"array({', '.join(map(repr, self.names))})")

    def each_feature(self) -> Column:
        """Explode each row to one row per ``feature``, with its ``bit`` position."""
        return posexplode(self.as_array()).alias("bit", "feature")

    def names_in(self, bits: str) -> Column:
        """Decode a bitset into comma-separated feature names in catalog order."""
        names_sql = ", ".join(
            f"if({bits} & {1 << bit}L = 0, NULL, '{name}')"
            for bit, name in enumerate(self.names)
        )
        return expr(f"if({bits} = 0, '', concat_ws(',', {names_sql}))")

    def flags(self) -> list[Column]:
        """Return one ``<name>_flag`` column per feature."""
        return [
            expr(f"{_feature_state_sql(bit)} AS `{name}_flag`")
            for bit, name in enumerate(self.names)
        ]


CATALOG = FeatureCatalog()


def _feature_state_sql(
    bit: int | str, held_column: str = "held", free_column: str = "free"
) -> str:
    """Return SQL for a feature's flag: 'free', '1' if paid, or '0' if absent."""
    return f"if(getbit({free_column}, {bit}) = 1, 'free', if(getbit({held_column}, {bit}) = 1, '1', '0'))"


def _parse_feature_entries() -> Column:
    """Parse the JSON array in ``features``, returning null if it is malformed or has no entries."""
    return when(
        col("features").contains("{"),
        parse_json_objects("features", "name string, price double"),
    )


def _exact_match_bitsets(
    catalog: FeatureCatalog, entries: Column | None = None
) -> Column:
    """Build bitsets by exact name match on ``entries``, parsing them from ``features`` if not provided."""
    mask_by_name = expr(
        f"map({', '.join(f'{name!r}, {1 << bit}L' for bit, name in enumerate(catalog.names))})"
    )

    def merge_entry(acc: Column, entry: Column) -> Column:
        mask = zeroifnull(mask_by_name[entry["name"]])
        free_mask = when(entry["price"] == 0, mask).otherwise(0)
        return struct(
            acc["held"].bitwiseOR(mask).alias("held"),
            acc["free"].bitwiseOR(free_mask).alias("free"),
        )

    empty_bitsets = expr("named_struct('held', 0L, 'free', 0L)")
    return coalesce(
        aggregate(
            _parse_feature_entries() if entries is None else entries,
            empty_bitsets,
            merge_entry,
        ),
        empty_bitsets,
    )


def _substring_match_bitsets(catalog: FeatureCatalog) -> Column:
    """Build bitsets by legacy substring matching, which also matches longer names and treats a price of 0.5 as free."""
    hidden, hidden_by = _HIDDEN_BY_SUBSTRING

    def matches_free(name: Column) -> Column:
        substring = concat(lit('"'), name, lit('","price":0'))
        return (name != _NEVER_FREE_BY_SUBSTRING) & contains_text("features", substring)

    def matches_held(name: Column) -> Column:
        return matches_free(name) | contains_text(
            "features", name, unless=when(name == hidden, hidden_by)
        )

    def build_bitset(predicate) -> Column:
        reversed_names = reverse(catalog.as_array())
        return aggregate(
            reversed_names,
            lit(0).cast("long"),
            lambda acc, name: 2 * acc + when(predicate(name), 1).otherwise(0),
        )

    return struct(
        build_bitset(matches_held).alias("held"),
        build_bitset(matches_free).alias("free"),
    )


def with_feature_bitsets(
    df: DataFrame, catalog: FeatureCatalog = CATALOG, match: str = "exact"
) -> DataFrame:
    """Add the ``held`` and ``free`` bitsets, using JSON parsing ('exact') or legacy 'substring' matching."""
    matchers = {"exact": _exact_match_bitsets, "substring": _substring_match_bitsets}
    if match not in matchers:
        raise ValueError(f"unknown match {match!r}; choose 'exact' or 'substring'")
    # A generator evaluates its input once, which prevents downstream filters from re-parsing the JSON.
    return df.select("*", inline_outer(array(matchers[match](catalog))))


def with_bitsets_by_catalog(
    df: DataFrame, catalogs: Mapping[str, FeatureCatalog]
) -> DataFrame:
    """Add a struct of ``held`` and ``free`` bitsets named after each catalog, parsing the JSON only once."""
    parsed = df.select(
        "*", explode_outer(array(_parse_feature_entries())).alias("entries")
    )
    bitsets = {
        name: _exact_match_bitsets(catalog, col("entries"))
        for name, catalog in catalogs.items()
    }
    return parsed.withColumns(bitsets).drop("entries")


def feature_states(
    history: DataFrame, catalog: FeatureCatalog = CATALOG, match: str = "exact"
) -> DataFrame:
    """Flag each feature as free, paid or absent for every history row."""
    return with_feature_bitsets(history, catalog, match).select(
        "history_id", *catalog.flags()
    )


def feature_match_audit(
    history: DataFrame, catalog: FeatureCatalog = CATALOG
) -> DataFrame:
    """Count history rows by feature, exact state and substring state, parsing each distinct JSON string once."""
    json_counts = history.groupBy("features").count()
    legacy_bitsets = with_feature_bitsets(
        json_counts, catalog, "substring"
    ).withColumnsRenamed({"held": "seen", "free": "seen_free"})
    states = (
        with_feature_bitsets(legacy_bitsets, catalog)
        .select("*", catalog.each_feature())
        .selectExpr(
            "feature",
            f"{_feature_state_sql('bit')} AS exact_state",
            f"{_feature_state_sql('bit', 'seen', 'seen_free')} AS substring_state",
            "count",
        )
    )
    return states.groupBy("feature", "exact_state", "substring_state").agg(
        F.sum("count").alias("history_rows")
    )


def count_delta() -> Column:
    """Return the change in the billing system's feature count since the ``previous`` row."""
    return expr("featurecount - if(previous IS NULL, 0, previous.featurecount)")


def count_deltas(paid_delta: Column) -> dict[str, Column]:
    """Return ``count_delta``, ``paid_delta`` and ``free_delta`` (the absolute count delta minus paid changes)."""
    delta = count_delta()
    return {
        "count_delta": delta,
        "paid_delta": paid_delta,
        "free_delta": F.abs(delta) - paid_delta,
    }


def changed_features(
    history: DataFrame,
    catalog: FeatureCatalog = CATALOG,
    match: str = "exact",
    lag_columns: Sequence[str] = (),
) -> DataFrame:
    """Compare each history row with the organization's previous row, and add the ``count_deltas`` columns.

    ``changed`` lists the tracked features whose flag changed and is not currently free. The previous row's
    ``lag_columns`` are included in the ``previous`` struct. Rows with a null ``org_id`` have no previous row.
    """
    slicer = SkewSlicer(history, "org_id", HISTORY_ORDER)
    # Copy boundary rows between slices as raw JSON, so that every row is parsed once, just before the shuffle.
    sliced = slicer.lend_ends(
        slicer.cut(history), ["features", "featurecount", *lag_columns]
    )
    transitions = slicer.with_previous(
        with_feature_bitsets(sliced, catalog, match),
        ["held", "free", "featurecount", *lag_columns],
    )
    return (
        transitions.withColumn("changed_bits", expr(catalog.changed_bits()))
        .withColumns(
            {
                "changed": catalog.names_in("changed_bits"),
                **count_deltas(bit_count("changed_bits")),
            }
        )
        .drop("changed_bits", SLICE_COLUMN)
    )
