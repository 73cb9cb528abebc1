"""Skew-resistant operations over each key's ordered rows.

A window partitioned by key would send the largest account's entire history to a single task. These
operators split a hot key's history into slices, process the slices in parallel, and pass only one row
per slice across slice boundaries. The full dataset is shuffled once.
"""

from collections import Counter
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    from_json,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from funnelworks.functions.columns import flag
from funnelworks.functions.dates import micros_since_origin
from funnelworks.operators.joins import force_reshuffle
from funnelworks.operators.reshape import union_all

SLICE_COLUMN = "_slice"
SAMPLES_PER_PARTITION = 16
MAX_SAMPLES = 1 << 16
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_RANGES_PER_BLOCK = 4


class SkewSlicer:
    """Range-partition hot keys, those that would fill at least half a shuffle partition, into slices.

    ``order`` sorts a key's rows, nulls last, and must end with a unique id. Without a ``key``, the whole table
    is one sequence. The constructor scans those columns once for a bounded sample and uses the hot keys'
    sampled rows as slice boundaries, so slices stay small even if a key's rows all share one timestamp.
    Boundaries only balance the load and never affect results, so a similar, cheaper DataFrame can be sampled.
    """

    def __init__(self, rows: DataFrame, key: str | None, order: Sequence[str]) -> None:
        self.keys = [key] if key else []
        self.order = list(order)
        fields = ", ".join(
            f"`{name}` IS NULL AS `no_{name}`, `{name}`" for name in order
        )
        self.position = expr(f"struct({fields})")
        self._parts = [*self.keys, SLICE_COLUMN]
        self._within_slice = Window.partitionBy(*self._parts).orderBy(
            *map(asc_nulls_last, order)
        )
        self._across_slices = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)

        key_expr = col(key) if key else lit(0)
        sample = self._sample(rows).select(
            key_expr.alias("owner"), self.position.alias("position")
        )
        sampled_rows = sample.withColumn(
            "json", to_json("position", _MICROSECOND_TIMESTAMP_OPTIONS)
        ).collect()
        key_counts = Counter(row.owner for row in sampled_rows)
        hot_keys = {
            value
            for value, count in key_counts.items()
            if count >= SAMPLES_PER_PARTITION / 2
        }
        self._cuts = [
            row.json
            for row in sorted(sampled_rows, key=lambda row: row.position)
            if row.owner in hot_keys
        ]
        self._cuts_type = ArrayType(sample.schema["position"].dataType)
        self._is_busy = key_expr.isin(sorted(hot_keys - {None})) | (
            key_expr.isNull() & lit(None in hot_keys)
        )

    def _sample(self, rows: DataFrame) -> DataFrame:
        """Sample one pseudo-random row from each of a fixed number of hash buckets, avoiding a row count."""
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        id_hash = xxhash64(self.order[-1])
        buckets = rows.groupBy(
            pmod(id_hash, min(SAMPLES_PER_PARTITION * num_partitions, MAX_SAMPLES))
        )
        return buckets.agg(
            *[min_by(name, id_hash).alias(name) for name in (*self.keys, *self.order)]
        )

    def cut(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice id. Boundaries are literals in the query plan, so task retries are deterministic."""
        rows = rows.withColumns(
            {"_position": when(self._is_busy, self.position), SLICE_COLUMN: lit(0)}
        )
        # Binary search over the boundaries, one projection per step. Each step appends a bit to the slice id.
        for bit in reversed(range(len(self._cuts).bit_length())):
            midpoints = ",".join(self._cuts[(1 << bit) - 1 :: 2 << bit])
            midpoint = get(
                from_json(
                    lit(f"[{midpoints}]"),
                    self._cuts_type,
                    _MICROSECOND_TIMESTAMP_OPTIONS,
                ),
                SLICE_COLUMN,
            )
            rows = rows.withColumn(
                SLICE_COLUMN, 2 * col(SLICE_COLUMN) + flag(midpoint <= col("_position"))
            )
        return force_reshuffle(rows.drop("_position"), self.keys)

    def lend_ends(self, sliced: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Pad each slice with the ``columns`` of the preceding slice's last row, for use by ``with_previous``."""
        last_row = max_by(
            struct(*dict.fromkeys([*self.order, *columns])), self.position
        ).alias("last")
        slice_ends = sliced.where(self._is_busy).groupBy(*self._parts).agg(last_row)
        next_slice = lead(SLICE_COLUMN).over(self._across_slices).alias(SLICE_COLUMN)
        return union_all(
            sliced,
            slice_ends.select(
                *self.keys, next_slice, "last.*", lit(True).alias("_lent")
            ),
        )

    def with_previous(self, padded: DataFrame, lag_cols: Sequence[str]) -> DataFrame:
        """Add ``previous`` to the output of ``lend_ends``, then drop the padding rows."""
        lagged = lag(struct(*lag_cols)).over(self._within_slice)
        previous = when(isnotnull(self.keys[0]), lagged) if self.keys else lagged
        return (
            padded.withColumn("previous", previous).where("_lent IS NULL").drop("_lent")
        )

    def with_running_count(
        self, sliced: DataFrame, condition: Column, output_col: str
    ) -> DataFrame:
        """Add ``output_col``: the running count of ``condition`` within the slice plus the totals of earlier slices."""
        slice_counts = (
            sliced.where(self._is_busy)
            .groupBy(*self._parts)
            .agg(count_if(condition).alias("size"))
        )
        offset = (F.sum("size").over(self._across_slices) - col("size")).alias(
            "_earlier"
        )
        running_window = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_counts = sliced.withColumn(
            "_local", count_if(condition).over(running_window)
        )
        joined = local_counts.join(
            slice_counts.select(*self._parts, offset), self._parts, "left"
        )
        return joined.select(
            *sliced.columns, (zeroifnull("_earlier") + col("_local")).alias(output_col)
        )


def previous_values(
    rows: DataFrame, slicing: SkewSlicer, lag_cols: Sequence[str]
) -> DataFrame:
    """Add ``previous``: a struct of the ``lag_cols`` from the key's preceding row.

    It is null for a key's first row and for rows with a null key.
    """
    return slicing.with_previous(
        slicing.lend_ends(slicing.cut(rows), lag_cols), lag_cols
    ).drop(SLICE_COLUMN)


def running_count(
    rows: DataFrame, slicing: SkewSlicer, condition: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``: the running count per key of rows that satisfy ``condition``. Keys must be non-null."""
    return slicing.with_running_count(slicing.cut(rows), condition, output_col).drop(
        SLICE_COLUMN
    )


def group_consecutive_values(
    rows: DataFrame, slicing: SkewSlicer, value_col: str
) -> DataFrame:
    """Return one row per ``run`` of consecutive equal ``value_col`` values (null-safe), numbered from 1 per key.

    Keys and timestamps (the first order column) must be non-null. A run has ``row_count`` rows and lasts
    from ``valid_from`` until the next run begins at ``valid_to``.
    """
    lagged = slicing.with_previous(
        slicing.lend_ends(slicing.cut(rows), [value_col]), [value_col]
    )
    is_run_start = isnull("previous") | ~col(f"previous.{value_col}").eqNullSafe(
        col(value_col)
    )
    numbered = slicing.with_running_count(
        lagged.withColumn("_opens", is_run_start), col("_opens"), "_run"
    )
    # Also emit each run's first row under the previous run, to supply that run's valid_to.
    stacked = numbered.selectExpr(
        "*", "stack(2, _run, true, if(_opens, _run - 1, 0), false) AS (run, _member)"
    )
    is_member = col("_member")
    ts = col(slicing.order[0])
    return (
        stacked.where("run > 0")
        .groupBy(*slicing.keys, "run")
        .agg(
            F.min(when(is_member, col(value_col))).alias(value_col),
            F.min(ts).alias("valid_from"),
            F.min(when(~is_member, ts)).alias("valid_to"),
            count_if(is_member).alias("row_count"),
        )
    )


def neighbour_counts(rows: DataFrame, key: str, ts: str, days: int) -> DataFrame:
    """Count the key's rows in [ts - days, ts) as ``rows_before`` and in [ts, ts + days] as ``rows_after``.

    Rows are partitioned into time blocks, and those near a boundary are replicated to the adjacent block so
    that each block can be counted independently. The counts are differences of running counts, because a
    sliding window frame would be recomputed for every row.
    """
    range_micros = days * 86400 * 1_000_000
    block_micros = _RANGES_PER_BLOCK * range_micros
    block_ids = expr(
        f"explode(sequence((_at - {range_micros}) div {block_micros}, (_at + {range_micros}) div {block_micros}))"
    )
    replicated = (
        force_reshuffle(rows, [key])
        .withColumn("_at", micros_since_origin(ts))
        .withColumn("_block", block_ids)
    )
    block_window = Window.partitionBy(key, "_block").orderBy("_at")
    running_counts = {
        name: F.count("*").over(
            block_window.rangeBetween(Window.unboundedPreceding, end)
        )
        for name, end in {
            "_expired": -range_micros - 1,
            "_earlier": -1,
            "_reached": range_micros,
        }.items()
    }
    counts = {
        "rows_before": expr("_earlier - _expired"),
        "rows_after": expr("_reached - _earlier"),
    }
    original_rows = replicated.withColumns(running_counts).where(
        f"_block = _at div {block_micros}"
    )
    return original_rows.withColumns(counts).drop("_at", "_block", *running_counts)


def ordered_path(
    rows: DataFrame,
    slicing: SkewSlicer,
    texts: Sequence[str],
    separator: str | None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Concatenate each ``texts`` column in order per key, into an array if ``separator`` is None, and count ``steps``.

    ``keys`` adds grouping columns to the slicer's key. Slices are sorted and concatenated in parallel, and only
    their partial results are merged into the key's output row, so the size of that row is the only limit.
    """

    def concat_ordered(
        df: DataFrame, group_cols: Sequence[str], sort_key: Column
    ) -> DataFrame:
        sorted_parts = sort_array(collect_list(struct(sort_key, *texts))).alias(
            "_parts"
        )
        grouped = df.groupBy(*group_cols).agg(
            sorted_parts, F.sum("steps").alias("steps")
        )
        combine = (
            flatten if separator is None else partial(array_join, delimiter=separator)
        )
        return grouped.select(
            *group_cols,
            *[combine(f"_parts.{name}").alias(name) for name in texts],
            "steps",
        )

    steps = slicing.cut(rows).withColumn("steps", lit(1))
    if separator is None:
        steps = steps.withColumns({name: array(name) for name in texts})
    keys = [*slicing.keys, *keys]
    return concat_ordered(
        concat_ordered(steps, [*keys, SLICE_COLUMN], slicing.position),
        keys,
        col(SLICE_COLUMN),
    )
