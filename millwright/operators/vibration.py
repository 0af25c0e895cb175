"""Per-equipment vibration baselines and outlier detection."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame

from millwright.functions.clock import DAY, WEEK
from millwright.functions.numeric import all_finite
from millwright.functions.spread import merge_moments, spread
from millwright.functions.sql import aliased_columns, present
from millwright.operators.reliability import EQUIPMENT_TIME_KEY
from millwright.operators.skew import salted_join
from millwright.operators.trailing import (
    SpreadSummary,
    aggregate_by_timestamp,
    trailing,
)
from millwright.sources.workspace import ScratchTable, checkpoint_rows


def rolling_alerts(
    readings: DataFrame,
    span: timedelta = WEEK,
    deviations: float = 3,
    min_baseline_rows: int = 10,
    slice_width: timedelta = DAY,
) -> DataFrame:
    """Return readings with vibration over ``deviations`` standard deviations above their equipment's rolling mean.

    Baselines cover the preceding ``span`` and are computed once per timestamp. Only the few timestamps whose
    peak exceeds the threshold are joined back to the readings, so the readings are scanned twice in total.
    """
    valid_df = readings.filter(
        f"{present(*EQUIPMENT_TIME_KEY)} AND {all_finite('vibration_ms2')}"
    ).select("equipment_id", "sensor_id", "reading_time", "vibration_ms2")
    threshold = f"baseline_mean + {deviations} * baseline_stddev"
    summary = SpreadSummary("vibration_ms2")
    timestamp_stats_df = aggregate_by_timestamp(
        valid_df, "equipment_id", summary, peak="max(vibration_ms2)"
    )
    candidates_df = (
        trailing(timestamp_stats_df, "equipment_id", summary, span, slice_width)
        .selectExpr(
            *EQUIPMENT_TIME_KEY,
            "peak",
            "recent.n AS baseline_rows",
            "recent.mean AS baseline_mean",
            "sqrt(try_divide(recent.m2, recent.n - 1)) AS baseline_stddev",
        )
        .filter(f"baseline_rows >= {min_baseline_rows} AND peak > {threshold}")
        .drop("peak")
    )
    sizes_df = timestamp_stats_df.selectExpr(*EQUIPMENT_TIME_KEY, "part.n AS count")
    return salted_join(
        valid_df, candidates_df, EQUIPMENT_TIME_KEY, sizes=sizes_df
    ).filter(f"vibration_ms2 > {threshold}")


_INITIAL_CLIP_STATE = """named_struct(
    'n', 0L, 'mean', 0D, 'stddev', 0D, 'low', double('-inf'), 'high', double('inf'), 'settled', false)"""
_LEVELS_WITHIN_BOUNDS = (
    "filter(levels, level -> level.mean BETWEEN clip.low AND clip.high)"
)


def _next_clip_expr(summaries_expr: str, deviations: float) -> str:
    """Build one sigma-clipping iteration: merge the summaries of the retained values and tighten the ``clip`` bounds."""
    stddev = "sqrt(kept.m2 / kept.n)"
    return merge_moments(
        summaries_expr,
        finish=f"""kept -> named_struct(
            'n', kept.n, 'mean', kept.mean, 'stddev', {stddev},
            'low', greatest(clip.low, kept.mean - {deviations} * {stddev}),
            'high', least(clip.high, kept.mean + {deviations} * {stddev}),
            'settled', kept.n = clip.n)""",
    )


def _collect_levels(counts_df: DataFrame, *keys: str) -> DataFrame:
    summary_expr = spread("count", "vibration_ms2", "0D")
    return counts_df.groupBy(*keys).agg(
        *aliased_columns(
            levels=f"sort_array(collect_list({summary_expr}))", readings="sum(count)"
        )
    )


def _clip_within_rows(counts_df: DataFrame, deviations: float) -> DataFrame:
    """Run all clipping iterations in one row per equipment. Each but the last removes at least one distinct value."""
    step_expr = (
        f"IF(clip.settled, clip, {_next_clip_expr(_LEVELS_WITHIN_BOUNDS, deviations)})"
    )
    clip_expr = f"aggregate(sequence(0, size(levels)), {_INITIAL_CLIP_STATE}, (clip, pass) -> {step_expr}) AS clip"
    return _collect_levels(counts_df, "equipment_id").selectExpr(
        "equipment_id", "readings", clip_expr
    )


def _clip_across_chunks(
    counts_df: DataFrame, hot_keys_df: DataFrame, deviations: float
) -> DataFrame:
    """Run each clipping iteration as a job over chunks of value counts, for equipment that has not yet converged."""
    chunked_df = salted_join(counts_df, hot_keys_df, ["equipment_id"]).selectExpr(
        "*", "pmod(hash(vibration_ms2), chunks) AS chunk"
    )
    chunk_arrays_df = checkpoint_rows(
        _collect_levels(chunked_df, "equipment_id", "chunk")
    )
    active_df = hot_keys_df.selectExpr("*", f"{_INITIAL_CLIP_STATE} AS clip")
    converged_dfs = []
    while not active_df.isEmpty():
        bounds_df = active_df.selectExpr(
            "equipment_id", "explode(sequence(0, chunks - 1)) AS chunk", "clip"
        )
        clip_state_df = ScratchTable(
            chunk_arrays_df.join(bounds_df, ["equipment_id", "chunk"])
            .selectExpr(
                "equipment_id",
                "readings",
                "clip",
                f"{merge_moments(_LEVELS_WITHIN_BOUNDS)} AS part",
            )
            .groupBy("equipment_id", "clip")
            .agg(
                *aliased_columns(
                    readings="sum(readings)", parts="sort_array(collect_list(part))"
                )
            )
            .selectExpr(
                "equipment_id",
                "readings",
                f"{_next_clip_expr('parts', deviations)} AS clip",
            )
        ).rows
        converged_dfs.append(clip_state_df.filter("clip.settled"))
        active_df = clip_state_df.filter("NOT clip.settled").join(
            hot_keys_df, "equipment_id"
        )
    return reduce(DataFrame.union, converged_dfs)


def compute_baselines(
    readings: DataFrame, deviations: float = 3, levels_per_chunk: int = 50_000
) -> DataFrame:
    """Compute vibration mean and standard deviation per equipment, sigma-clipping at ``deviations`` until convergence.

    Readings are first reduced to distinct values with their counts (``levels``). Equipment whose
    distinct values fit in one chunk is clipped to convergence in a single step. Higher-cardinality
    equipment is split into chunks and clipped one iteration at a time, with the same result.
    """
    if deviations <= 1:
        raise ValueError("Clipping at one deviation or less can remove every value")
    valid_df = readings.filter(
        f"{present('equipment_id')} AND {all_finite('vibration_ms2')}"
    )
    counts_df = checkpoint_rows(
        valid_df.groupBy("equipment_id", "vibration_ms2").count()
    )
    sizes_df = counts_df.groupBy("equipment_id").agg(
        *aliased_columns(chunks=f"int(ceil(count(*) / {levels_per_chunk}))")
    )
    hot_keys_df = checkpoint_rows(sizes_df.filter("chunks > 1"))
    if hot_keys_df.isEmpty():
        clip_state_df = _clip_within_rows(counts_df, deviations)
    else:
        single_chunk_df = salted_join(
            counts_df, hot_keys_df, ["equipment_id"], "left_anti"
        )
        clip_state_df = _clip_within_rows(single_chunk_df, deviations).union(
            _clip_across_chunks(counts_df, hot_keys_df, deviations)
        )
    return clip_state_df.selectExpr(
        "equipment_id",
        "clip.n AS kept_rows",
        "readings - clip.n AS removed_rows",
        "clip.mean AS baseline_mean",
        "clip.stddev AS baseline_stddev",
    )
