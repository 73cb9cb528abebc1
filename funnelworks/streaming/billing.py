"""Live tables of payments and plan changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lit, to_date, zeroifnull

from funnelworks.functions.numbers import money
from funnelworks.operators.filters import filter_not_null
from funnelworks.operators.joins import join_dimension
from funnelworks.operators.ranking import latest_per_key
from funnelworks.operators.reshape import union_all
from funnelworks.operators.sequences import SkewSlicer, previous_values
from funnelworks.plans.payments.volume import method_payments
from funnelworks.plans.subscriptions.events import ENROLLMENT_KEY, HISTORY_ORDER
from funnelworks.sources.files import join_path
from funnelworks.sources.stored import WITHDRAWN, BatchLog, KeyedTable
from funnelworks.sources.workspace import cached, materialized
from funnelworks.streaming.copies import deduplicate_stream
from funnelworks.streaming.live_table import (
    KeyedLiveTable,
    LiveTable,
    flag_late_arrivals,
)

EXIT_SALT_BUCKETS = 16


class PaymentTotals(KeyedLiveTable):
    """Daily payment count, volume and exact distinct count of paying organizations per payment method."""

    source = "payments"
    schema = "date date, method string, payment_count bigint, gmv decimal(18,2), organizations bigint"
    keys = ("date", "method")

    def _updates(self, df: DataFrame) -> DataFrame:
        payments = method_payments(df)
        # Deduplicate organizations per day and method, so a plain count gives the distinct count.
        payer_days = filter_not_null(payments, "org_id").drop("amount")
        distinct_payers = deduplicate_stream(payer_days, *payer_days.columns)
        return (
            union_all(payments.drop("org_id"), distinct_payers)
            .groupBy(*self.keys)
            .agg(
                count("amount").alias("payment_count"),
                money(F.sum("amount")).alias("gmv"),
                count("org_id").alias("organizations"),
            )
        )


def _get_recent_history(history: DataFrame, batch_df: DataFrame) -> DataFrame:
    """For each organization in a logged batch, return its rows from the earliest new one on, plus the preceding row."""
    earliest = batch_df.groupBy("org_id").agg(F.min("ts").alias("since"))
    # All older rows share a null group key, so they are reduced to the latest row before the shuffle.
    group_key = expr("if(ts < since, NULL, history_id)")
    affected = join_dimension(history, earliest, ["org_id"], "inner").withColumn(
        "own_group", group_key
    )
    return latest_per_key(affected, ["org_id", "own_group"], HISTORY_ORDER).drop(
        "since", "own_group"
    )


def _compute_restated_deltas(recent: DataFrame, batch_id: int) -> DataFrame:
    """Compute deltas for a batch's rows and their successors, tombstoning successors whose count delta is now zero."""
    slicer = SkewSlicer(recent, "org_id", HISTORY_ORDER)
    lagged = previous_values(
        recent, slicer, ["featurecount", "featuresum", "arrived_in"]
    )
    count_delta = col("featurecount") - zeroifnull("previous.featurecount")
    fee_delta = money(zeroifnull("featuresum") - zeroifnull("previous.featuresum"))
    deltas = lagged.withColumns(
        {
            "count_delta": count_delta,
            "fee_delta": fee_delta,
            WITHDRAWN: count_delta == 0,
        }
    )
    return deltas.where(
        f"if(arrived_in = {batch_id}, count_delta != 0, previous.arrived_in = {batch_id})"
    )


class FeatureDeltas(KeyedLiveTable):
    """Plan history rows where an organization's feature count changed.

    In-order rows need only their organization's latest row, which is kept as state. A late-arriving row sorts
    before an existing row and changes that row's deltas. To handle this, each batch is logged, and late rows and
    their successors are recomputed from the logged history of their organizations.
    """

    source = "plan_history"
    schema = "history_id bigint, org_id bigint, ts timestamp_ntz, count_delta int, fee_delta decimal(18,2)"
    keys = ("history_id",)
    log_schema = """
        history_id bigint, org_id bigint, ts timestamp_ntz,
        featurecount int, featuresum decimal(18,2), arrived_in bigint
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.log = BatchLog(
            spark, join_path(output_dir, "log"), self.log_schema, bucket_by="org_id"
        )
        self.latest = KeyedTable(
            spark,
            join_path(output_dir, "latest"),
            self.log_schema,
            ["org_id"],
            HISTORY_ORDER,
            bucket_by="org_id",
        )

    def _updates(self, df: DataFrame) -> DataFrame:
        valid_df = filter_not_null(df, "org_id", "ts", "featurecount")
        return valid_df.select("org_id", *HISTORY_ORDER, "featurecount", "featuresum")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and not self.latest.versions():
            self._keep_latest(self.log.read(), batch_id - 1)
        with cached(
            batch_df.withColumn("arrived_in", lit(batch_id).cast("long"))
        ) as incoming:
            self.log.write_batch(incoming, batch_id)
            latest = self.latest.read(matching=incoming.select("org_id"))
            with materialized(
                flag_late_arrivals(latest, incoming, "org_id", HISTORY_ORDER), "latest"
            ) as flagged:
                late_org_history = self.log.read(
                    matching=flagged.where("is_late").select("org_id")
                )
                existing = union_all(
                    late_org_history, flagged.where("NOT is_late")
                ).where(f"arrived_in < {batch_id}")
                with cached(
                    _get_recent_history(
                        union_all(incoming, existing.drop("is_late")), incoming
                    )
                ) as recent:
                    self.table.write_batch(
                        _compute_restated_deltas(recent, batch_id), batch_id
                    )
            self._keep_latest(incoming, batch_id)

    def _keep_latest(self, df: DataFrame, batch_id: int) -> None:
        self.latest.write_batch(latest_per_key(df, ["org_id"], HISTORY_ORDER), batch_id)


class ExitMatches(LiveTable):
    """Subscription enrollments joined to their exits, regardless of arrival order. Each pair is appended once.

    To avoid skew when an enrollment has many exits, exits are salted and enrollments are replicated to every salt.
    """

    source = "plan_history"
    schema = """
        enrollment_id bigint, exit_id bigint, org_id bigint,
        enrollment_ts timestamp_ntz, exit_ts timestamp_ntz, days_subscribed int
    """

    def _updates(self, df: DataFrame) -> DataFrame:
        enrollments = filter_not_null(
            df.where("enrollment = 1"), *ENROLLMENT_KEY
        ).selectExpr(
            "history_id AS enrollment_id",
            *ENROLLMENT_KEY,
            f"explode(sequence(0, {EXIT_SALT_BUCKETS - 1})) AS lane",
        )
        exits = filter_not_null(
            df.where("movetofree = 1"), "org_id", "last_enrollment_ts"
        ).selectExpr(
            "history_id AS exit_id",
            "org_id",
            "last_enrollment_ts AS enrollment_ts",
            "last_exit_ts AS exit_ts",
            f"pmod(hash(history_id), {EXIT_SALT_BUCKETS}) AS lane",
        )
        days_subscribed = datediff(to_date("exit_ts"), to_date("enrollment_ts"))
        return enrollments.join(exits, [*ENROLLMENT_KEY, "lane"]).withColumn(
            "days_subscribed", days_subscribed
        )
