"""Adoption metrics for individual add-ons and add-on bundles."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    lag,
    lit,
    map_from_arrays,
    size,
    sort_array,
    split,
)

from funnelworks.operators.filters import filter_not_null
from funnelworks.operators.periods import running_totals
from funnelworks.operators.ranking import latest_per_key
from funnelworks.operators.spines import date_spine, densify, literal_dimension
from funnelworks.plans.subscriptions.events import HISTORY_ORDER
from funnelworks.plans.subscriptions.revenue import month_end_states
from funnelworks.plans.upsell.features import (
    CATALOG,
    FeatureCatalog,
    with_feature_bitsets,
)
from funnelworks.reporting_calendar import Calendar
from funnelworks.sources.workspace import materialize

MIN_BUNDLE_SUPPORT = Fraction(5, 1000)
MIN_BUNDLE_ORGS = 3


def latest_org_features(
    history: DataFrame, catalog: FeatureCatalog = CATALOG
) -> DataFrame:
    """Return the ``held`` feature bitset from each organization's latest timestamped row."""
    timestamped = filter_not_null(history, "org_id", "ts").select(
        "org_id", *HISTORY_ORDER, "features"
    )
    return with_feature_bitsets(
        latest_per_key(timestamped, ["org_id"], HISTORY_ORDER), catalog
    ).select("org_id", "held")


def feature_adoption(
    history: DataFrame, calendar: Calendar, catalog: FeatureCatalog = CATALOG
) -> DataFrame:
    """For each month end and feature, count the organizations that pay for it, have it free, gained it or dropped it.

    Only deltas are aggregated; running totals carry the counts forward through months with no changes.
    """
    states = with_feature_bitsets(
        month_end_states(history, calendar, "features"), catalog
    )
    org_window = Window.partitionBy("org_id").orderBy("date")
    transitions = (
        states.withColumns(
            {
                f"was_{name}": lag(name, 1, 0).over(org_window)
                for name in ("held", "free")
            }
        )
        .where("held != was_held OR free != was_free")
        .select("*", catalog.each_feature())
        .selectExpr(
            "date",
            "feature",
            "getbit(held, bit) - getbit(was_held, bit) AS held_step",
            "getbit(free, bit) - getbit(was_free, bit) AS free_step",
        )
    )
    first_month = f"DATE '{calendar.first_month}'"
    deltas = transitions.where("held_step != 0 OR free_step != 0").selectExpr(
        f"greatest(date, {first_month}) AS date",
        "feature",
        "held_step - free_step AS paid_orgs",
        "free_step AS free_orgs",
        f"int(date >= {first_month} AND held_step > 0) AS gained",
        f"int(date >= {first_month} AND held_step < 0) AS dropped",
    )
    features = literal_dimension(history.sparkSession, "feature", catalog.names)
    spine = date_spine(features, calendar.first_month, calendar.last_month, "month")
    monthly = densify(spine, deltas, ["paid_orgs", "free_orgs", "gained", "dropped"])
    return running_totals(
        monthly, ["feature"], ["paid_orgs", "free_orgs"]
    ).withColumnRenamed("date", "month")


def feature_bundles(
    history: DataFrame,
    catalog: FeatureCatalog = CATALOG,
    min_support: Fraction = MIN_BUNDLE_SUPPORT,
    min_orgs: int = MIN_BUNDLE_ORGS,
) -> DataFrame:
    """Mine frequent itemsets of two or more features across organizations and compute their ``lift``."""
    baskets = materialize(
        latest_org_features(history, catalog).where("held != 0").select("held"),
        "baskets",
    )
    count_exprs = [
        f"coalesce(sum(getbit(held, {bit})), 0)" for bit in range(len(catalog.names))
    ]
    total, *feature_counts = baskets.selectExpr(
        "greatest(count(*), 1)", *count_exprs
    ).first()
    min_count = max(min_orgs, math.ceil(min_support * total))
    # Subtract 0.5 so that floating-point error cannot shift the count threshold.
    fp_growth = FPGrowth(
        itemsCol="items", minSupport=min(1.0, (min_count - 0.5) / total)
    )
    bundles = fp_growth.fit(
        baskets.select(split(catalog.names_in("held"), ",").alias("items"))
    ).freqItemsets

    support_by_feature = map_from_arrays(
        catalog.as_array(), lit([count / total for count in feature_counts])
    )
    expected_count = aggregate(
        "items", lit(float(total)), lambda acc, name: acc * support_by_feature[name]
    )
    return bundles.where((size("items") > 1) & (col("freq") >= min_count)).select(
        array_join(sort_array("items"), ",").alias("bundle"),
        size("items").alias("bundle_size"),
        col("freq").alias("organizations"),
        (col("freq") / expected_count).alias("lift"),
    )
