"""Add-on recommendations based on peer group take rates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    expr,
    getbit,
    lit,
    posexplode,
    sort_array,
    struct,
)

from funnelworks.functions.columns import sums
from funnelworks.models.linear import label
from funnelworks.operators.filters import filter_not_null, split_by_date
from funnelworks.operators.joins import join_dimension
from funnelworks.operators.reshape import union_all
from funnelworks.operators.spines import single_row
from funnelworks.plans.upsell.adoption import latest_org_features
from funnelworks.plans.upsell.features import CATALOG, FeatureCatalog, changed_features
from funnelworks.sources.workspace import materialize

TRAINING_CUTOFF = date(2025, 1, 1)
_PEER_GROUP_COLUMNS = ("vertical", "org_type")
# Grouping levels from coarsest to finest, each mapped to the prior weight (in purchases) of its parent level's rate.
_SHRINKAGE = {(): 1, ("vertical",): 40, _PEER_GROUP_COLUMNS: 400}


def _with_peer_group(df: DataFrame, orgs: DataFrame) -> DataFrame:
    enriched = join_dimension(
        df, orgs.select("org_id", *_PEER_GROUP_COLUMNS), ["org_id"]
    )
    return enriched.select(*df.columns, *map(label, _PEER_GROUP_COLUMNS))


def take_rates(
    history: DataFrame, orgs: DataFrame, catalog: FeatureCatalog = CATALOG
) -> DataFrame:
    """Compute the take ``rate`` per peer group and feature, among purchases by buyers that lacked the feature.

    Rates for small groups are shrunk toward the vertical's rate, which is in turn shrunk toward the global rate.
    """
    feature_changes = changed_features(history, catalog)
    purchases = feature_changes.selectExpr(
        "org_id", "held", "~coalesce(previous.held, 0) AS lacked"
    ).where("held & lacked != 0")
    # Include peer groups with no purchases, plus a group for unknown organizations.
    peer_groups = union_all(
        orgs.select(*_PEER_GROUP_COLUMNS), single_row(orgs.sparkSession)
    ).select(*map(label, _PEER_GROUP_COLUMNS))
    opportunities = (
        union_all(_with_peer_group(purchases, orgs), peer_groups.distinct())
        .select("*", catalog.each_feature())
        .selectExpr(
            "*", "getbit(lacked, bit) AS chances", "getbit(held & lacked, bit) AS takes"
        )
    )
    counts = opportunities.groupBy(*_PEER_GROUP_COLUMNS, "bit", "feature").agg(
        *sums(["chances", "takes"])
    )
    counts = materialize(counts, "take-rates")

    rates = counts.drop("chances", "takes").withColumn(
        "rate", lit(1 / len(catalog.names))
    )
    for group_columns, prior_weight in _SHRINKAGE.items():
        group_counts = counts.groupBy(*group_columns, "feature").agg(
            *sums(["chances", "takes"])
        )
        smoothed_rate = expr(
            f"(takes + {prior_weight} * rate) / (chances + {prior_weight})"
        )
        rates = (
            join_dimension(rates, group_counts, [*group_columns, "feature"])
            .withColumn("rate", smoothed_rate)
            .drop("chances", "takes")
        )
    return rates


def recommend_next_features(
    history: DataFrame,
    orgs: DataFrame,
    training_cutoff: date = TRAINING_CUTOFF,
    top_k: int = 3,
    catalog: FeatureCatalog = CATALOG,
) -> DataFrame:
    """For each organization with add-ons, recommend the ``top_k`` it does not have, ranked by peer group take rate."""
    train_df, _ = split_by_date(
        filter_not_null(history, "org_id"), "ts", training_cutoff
    )
    ranked_features = sort_array(
        collect_list(struct(-col("rate"), "feature", "bit"))
    ).alias("ranking")
    rankings = (
        take_rates(train_df, orgs, catalog)
        .groupBy(*_PEER_GROUP_COLUMNS)
        .agg(ranked_features)
    )
    eligible_orgs = latest_org_features(train_df, catalog).where(
        bit_count("held").between(1, len(catalog.names) - top_k)
    )
    candidate_features = F.filter(
        "ranking", lambda entry: getbit("held", entry["bit"]) == 0
    )["feature"]
    recommendations = join_dimension(
        _with_peer_group(eligible_orgs, orgs), rankings, _PEER_GROUP_COLUMNS
    ).select(
        "org_id",
        posexplode(F.slice(candidate_features, 1, top_k)).alias("index", "feature"),
    )
    return recommendations.selectExpr("org_id", "index + 1 AS position", "feature")
