"""Impact analysis of history rows that the upsell report would classify differently under proposed rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, expr, struct

from funnelworks.operators.joins import join_dimension
from funnelworks.operators.sequences import SkewSlicer
from funnelworks.plans.subscriptions.events import HISTORY_ORDER
from funnelworks.plans.upsell.features import (
    FeatureCatalog,
    count_delta,
    with_bitsets_by_catalog,
)
from funnelworks.plans.upsell.report import (
    classify_attach,
    classify_feature_change,
    sales_evidence,
    with_purchase_flag,
)
from funnelworks.rules import RULES, Rules

_CLASSIFICATION_COLUMNS = ("changed", "feature_change", "attach_type")


def _classification_exprs(scenario: str, catalog: FeatureCatalog) -> dict[str, Column]:
    """Build classification columns from the changes in ``<scenario>_bits`` and the evidence in ``<scenario>_sales``."""
    return {
        f"{scenario}_changed": catalog.names_in(f"{scenario}_bits"),
        f"{scenario}_feature_change": classify_feature_change(
            bit_count(f"{scenario}_bits")
        ),
        f"{scenario}_attach_type": classify_attach(f"{scenario}_sales."),
    }


def upsell_rule_impact(
    history: DataFrame,
    opportunities: DataFrame,
    activities: DataFrame,
    proposed: Rules,
    standard: Rules = RULES,
) -> DataFrame:
    """Return rows whose changed add-ons, feature change or attach type differ between the two rule sets.

    Each row includes its opportunity and project under the proposed rules. Neither full report is built: each
    add-on list is parsed once for both catalogs and the history is sorted once, so both classifications are
    computed on the same row and can be compared without a join.
    """
    scenarios = {"standard": standard, "proposed": proposed}
    catalogs = {
        scenario: FeatureCatalog.of(rules) for scenario, rules in scenarios.items()
    }
    slicer = SkewSlicer(history, "org_id", HISTORY_ORDER)
    sliced = slicer.lend_ends(
        slicer.cut(with_purchase_flag(history)), ["features", "featurecount"]
    )
    transitions = slicer.with_previous(
        with_bitsets_by_catalog(sliced, catalogs), [*scenarios, "featurecount"]
    )
    change_exprs = [
        expr(catalog.changed_bits(f"{scenario}.")).alias(f"{scenario}_bits")
        for scenario, catalog in catalogs.items()
    ]
    transitions = transitions.select(
        "*", *change_exprs, count_delta().alias("count_delta")
    )

    standard_sales, proposed_sales = (
        sales_evidence(opportunities, activities, rules).select(
            "org_id", struct("*").alias(f"{scenario}_sales")
        )
        for scenario, rules in scenarios.items()
    )
    classified = join_dimension(
        transitions, standard_sales.join(proposed_sales, "org_id", "full"), ["org_id"]
    )
    for scenario, catalog in catalogs.items():
        classified = classified.withColumns(_classification_exprs(scenario, catalog))
    diff_condition = " OR ".join(
        f"standard_{name} != proposed_{name}" for name in _CLASSIFICATION_COLUMNS
    )
    comparison_columns = [
        f"{scenario}_{name}"
        for name in _CLASSIFICATION_COLUMNS
        for scenario in scenarios
    ]
    evidence_columns = ["proposed_sales.opportunity_id", "proposed_sales.project_id"]
    return classified.where(diff_condition).select(
        "history_id", "org_id", "ts", *comparison_columns, *evidence_columns
    )
