"""Attribution models that allocate enrollment credit to channels. All take account journey steps as input."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from funnelworks.operators.chains import compute_expected_visits
from funnelworks.operators.joins import filter_by_dimension
from funnelworks.operators.ranking import top_n_rows
from funnelworks.operators.sequences import (
    SkewSlicer,
    ordered_path,
    previous_values,
    running_count,
)
from funnelworks.plans.attribution.journeys import PATH_SEPARATOR
from funnelworks.plans.leads.touches import TOUCH_ORDER
from funnelworks.sources.workspace import materialize

# Channel names are lowercased, so they cannot collide with these states.
_START, _WON, _LOST = "START", "WON", "LOST"


def channel_attribution(steps: DataFrame) -> DataFrame:
    """Return first-touch, last-touch and linear enrollment credit per channel, plus the linearly attributed amount."""
    sort_key = struct(*TOUCH_ORDER)
    per_channel = (
        steps.where("won")
        .groupBy("entity_id", "amount", "channel")
        .agg(
            count("*").alias("steps"),
            F.min(sort_key).alias("earliest"),
            F.max(sort_key).alias("latest"),
        )
    )
    # Each account now has only one row per channel, so this window is safe from skew.
    journey_window = Window.partitionBy("entity_id")
    shares = per_channel.select(
        "channel",
        zeroifnull("amount").alias("amount"),
        (col("earliest") == F.min("earliest").over(journey_window)).alias("opens"),
        (col("latest") == F.max("latest").over(journey_window)).alias("closes"),
        (col("steps") / F.sum("steps").over(journey_window)).alias("share"),
    )
    return shares.groupBy("channel").agg(
        count_if("opens").alias("first_credit"),
        count_if("closes").alias("last_credit"),
        F.sum("share").alias("linear_credit"),
        expr("sum(share * amount) AS linear_amount"),
    )


def _with_previous_channel(steps: DataFrame) -> DataFrame:
    materialized = materialize(
        steps.select("entity_id", "won", *TOUCH_ORDER, "channel"), "journeys"
    )
    return previous_values(
        materialized, SkewSlicer(materialized, "entity_id", TOUCH_ORDER), ["channel"]
    )


def top_conversion_paths(steps: DataFrame, n: int = 50) -> DataFrame:
    """Return the ``n`` paths with the most enrollments, collapsing consecutive repeats of a channel.

    Paths are grouped by a 128-bit hash of their numbered steps, which aggregates in parallel regardless of
    path length. Path strings are built only for the top ``n`` paths and any ties at the cutoff.
    """
    changes = _with_previous_channel(steps).where(
        "previous IS NULL OR previous.channel != channel"
    )
    path_steps = materialize(
        changes.drop("previous").withColumnRenamed("channel", "journey"), "journeys"
    )
    slicer = SkewSlicer(path_steps, "entity_id", TOUCH_ORDER)
    digest = struct(
        *[bit_xor(xxhash64(lit(seed), "place", "journey")) for seed in (0, 1)]
    )
    numbered = running_count(path_steps, slicer, lit(True), "place")
    path_counts = (
        numbered.groupBy("entity_id", "won")
        .agg(digest.alias("digest"))
        .groupBy("digest")
        .agg(
            count("*").alias("accounts"),
            count_if("won").alias("enrolled"),
            F.min("entity_id").alias("entity_id"),
        )
    )
    path_counts = materialize(path_counts.where("enrolled > 0"), "journeys")

    sort_key = struct("enrolled", "accounts")
    cutoff = path_counts.orderBy(sort_key.desc()).limit(n).agg(F.min(sort_key)).scalar()
    top_paths = materialize(path_counts.where(sort_key >= cutoff), "journeys")
    path_strings = ordered_path(
        filter_by_dimension(path_steps, top_paths, ["entity_id"]),
        slicer,
        ["journey"],
        PATH_SEPARATOR,
    )
    return top_n_rows(
        top_paths.join(path_strings, "entity_id"), [sort_key.desc(), asc("journey")], n
    ).selectExpr(
        "position",
        "journey",
        "accounts",
        "enrolled",
        "enrolled / accounts AS conversion_rate",
    )


def channel_moves(steps: DataFrame) -> DataFrame:
    """Count ``source`` to ``target`` transitions: from START, between channels, and to WON or LOST."""
    source = coalesce("previous.channel", lit(_START)).alias("source")
    inbound_counts = (
        _with_previous_channel(steps).groupBy(source, "channel", "won").count()
    )
    # The number of journeys ending on a channel is its inbound transitions minus its outbound transitions.
    terminal_state = f"if(won, '{_WON}', '{_LOST}')"
    transitions = inbound_counts.selectExpr(f"""
        stack(3, source, channel, count, channel, {terminal_state}, count, source, {terminal_state}, -count)
        AS (source, target, moves)
    """)
    return (
        transitions.groupBy("source", "target")
        .agg(F.sum("moves").alias("moves"))
        .where("moves > 0")
    )


def markov_attribution(steps: DataFrame) -> DataFrame:
    """Credit each channel by its Markov chain removal effect: the share of enrollments lost without it.

    Removing a channel loses exactly the paths that reach it and then convert, so solving the chain once
    gives every channel's removal effect.
    """
    transitions = materialize(channel_moves(steps), "channel-moves")
    expected_visits = compute_expected_visits(transitions)
    channel_visits = expected_visits.selectExpr(
        f"if(source = '{_START}', target, source) AS channel",
        f"if(source = '{_START}', visits, 0) AS entries",
        "if(source = target, visits, 0) AS returns",
        f"if(target = '{_WON}', visits, 0) AS wins",
    )
    conversion_probs = (
        channel_visits.where(~col("channel").isin(_WON, _LOST))
        .groupBy("channel")
        .agg(
            expr("greatest(sum(entries) / (1 + sum(returns)) * sum(wins), 0) AS chance")
        )
    )
    # In a chain fitted to complete journeys, the conversion probability equals the observed conversion rate.
    journey_count, conversion_count = transitions.selectExpr(
        f"sum(if(source = '{_START}', moves, 0))",
        f"sum(if(target = '{_WON}', moves, 0))",
    ).first()
    if not conversion_count:
        return conversion_probs.selectExpr(
            "channel", "0D AS removal_effect", "0D AS credited_enrollments"
        )
    prob_sum = conversion_probs.agg(F.sum("chance")).scalar()
    return conversion_probs.select(
        "channel",
        (col("chance") * journey_count / conversion_count).alias("removal_effect"),
        (conversion_count * col("chance") / prob_sum).alias("credited_enrollments"),
    )
