"""K-means segmentation of organizations by payment method mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, greatest, lit

from funnelworks.operators.filters import filter_not_null
from funnelworks.plans.payments.volume import (
    METHOD_AMOUNT_COLUMNS,
    valid_payment_amount,
)
from funnelworks.sources.workspace import materialize

SHARE_TO_AMOUNT_COLUMN = {
    column.replace("_amount", "_share"): column
    for column in METHOD_AMOUNT_COLUMNS.values()
}
RESTARTS = 3


def payment_mix(settlements: DataFrame) -> DataFrame:
    """Compute each payment method's share of volume for every organization with a positive total."""
    volumes = (
        filter_not_null(settlements, "org_id")
        .groupBy("org_id")
        .agg(
            *[
                F.sum(valid_payment_amount(column)).cast("double").alias(column)
                for column in SHARE_TO_AMOUNT_COLUMN.values()
            ]
        )
        .withColumn("total", expr(" + ".join(SHARE_TO_AMOUNT_COLUMN.values())))
    )
    return volumes.where("total > 0").selectExpr(
        "org_id",
        *[
            f"{amount} / total AS {share}"
            for share, amount in SHARE_TO_AMOUNT_COLUMN.items()
        ],
    )


def cluster_payers(settlements: DataFrame, num_segments: int = 4) -> DataFrame:
    """Return each organization's payment mix and k-means ``segment``, using the lowest-cost of ``RESTARTS`` fits.

    Distinct mixes are weighted by organization count. With fewer mixes than segments, each gets its own segment.
    """
    mixes = materialize(payment_mix(settlements), "payment-mix")
    weighted_points = materialize(
        mixes.groupBy(*SHARE_TO_AMOUNT_COLUMN).agg(count("*").alias("weight")),
        "payment-mix",
    )
    max_range = greatest(
        *[F.max(share) - F.min(share) for share in SHARE_TO_AMOUNT_COLUMN]
    )
    num_points, scale, *min_shares = weighted_points.agg(
        count("*"), max_range, *map(F.min, SHARE_TO_AMOUNT_COLUMN)
    ).first()
    if min(num_segments, num_points) < 2:
        return mixes.withColumn("segment", lit(0))
    # Shifting and scaling uniformly preserves the clusters and helps k-means converge when mixes are very similar.
    features = array_to_vector(
        array(
            *[
                (col(share) - min_share) / scale
                for share, min_share in zip(SHARE_TO_AMOUNT_COLUMN, min_shares)
            ]
        )
    )
    estimator = KMeans(
        k=num_segments,
        weightCol="weight",
        predictionCol="segment",
        solver="row",
        tol=1e-3,
    )
    models = [
        estimator.setSeed(seed).fit(weighted_points.withColumn("features", features))
        for seed in range(RESTARTS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(mixes.withColumn("features", features)).drop("features")
