"""Deterministic approximate quantiles by iterative histogram refinement, without a global sort or a sketch."""

from collections import defaultdict
from collections.abc import Sequence
from math import ceil, nan, sqrt
from typing import NamedTuple

from pyspark.sql import DataFrame

from millwright.functions.sql import aliased_columns, quoted

# Initial log-scale bins are about 1.6% wide. Under 200,000 cover all doubles, and a typical measure uses hundreds.
_INITIAL_BIN_TEMPLATE = (
    "CASE WHEN {0} != 0 THEN signum({0}) * rint(64 * ln(abs({0})) + 50000) ELSE {0} END"
)

_PARTS_PER_REFINEMENT = 4096


class Bin(NamedTuple):
    """A histogram bin's minimum, maximum, count, sum, and sum of squared deviations from its mean (``m2``)."""

    low: float
    high: float
    n: int
    total: float
    m2: float


def histograms(df: DataFrame, fields: Sequence[str]) -> list[list[Bin]]:
    """Compute each field's non-empty bins in one scan, in ascending order. Nulls are skipped, and NaN sorts last."""
    value_exprs = [f"double({quoted(field)})" for field in fields]
    return _compute_histograms(
        df, [(expr, _INITIAL_BIN_TEMPLATE.format(expr)) for expr in value_exprs]
    )


def moments(bins: Sequence[Bin]) -> tuple[int, float | None, float | None]:
    """Return the count, mean and sample standard deviation of a histogram's values."""
    count = sum(bin_.n for bin_ in bins)
    mean = sum(bin_.total for bin_ in bins) / count if count else None
    if count < 2:
        return count, mean, None
    mean_deltas = (bin_.total / bin_.n - mean for bin_ in bins)
    sum_of_squares = sum(
        bin_.m2 + bin_.n * delta * delta for bin_, delta in zip(bins, mean_deltas)
    )
    return (
        count,
        mean,
        sqrt(sum_of_squares / (count - 1)) if sum_of_squares >= 0 else nan,
    )


def quantiles(
    df: DataFrame,
    fields: Sequence[str],
    field_histograms: Sequence[list[Bin]],
    probabilities: Sequence[float],
    relative_error: float,
) -> dict[tuple[str, float], float]:
    """Return approximate quantiles keyed by (field, probability), omitting fields with no values.

    The rank error is at most ``relative_error`` times the field's count. Each result is the minimum or
    maximum of the bin containing the target rank. Bins where neither is close enough are subdivided
    together, in one scan per round. Double precision limits this to four rounds, and one is typical.
    """
    pending, max_rank_error, results = {}, {}, {}
    for field, bins in zip(fields, field_histograms):
        count = sum(bin_.n for bin_ in bins)
        max_rank_error[field] = relative_error * count
        pending |= {
            (field, probability): (bins, max(1, ceil(probability * count)))
            for probability in probabilities
            if count
        }
    while pending:
        to_refine = {}
        for (field, probability), (bins, rank) in pending.items():
            target_bin, rank = _find_bin_for_rank(bins, rank)
            if (
                not target_bin.low < target_bin.high
                or min(rank - 1, target_bin.n - rank) <= max_rank_error[field]
            ):
                results[field, probability] = (
                    target_bin.low if 2 * rank <= target_bin.n else target_bin.high
                )
            else:
                to_refine[field, probability] = (
                    _sub_bin_exprs(f"double({quoted(field)})", target_bin),
                    rank,
                )
        refined_histograms = (
            _compute_histograms(df, [spec for spec, _ in to_refine.values()])
            if to_refine
            else []
        )
        pending = {
            key: (bins, rank)
            for (key, (_, rank)), bins in zip(to_refine.items(), refined_histograms)
        }
    return results


def _find_bin_for_rank(bins: Sequence[Bin], rank: int) -> tuple[Bin, int]:
    """Return the bin containing ``rank`` and the rank relative to that bin."""
    for bin_ in bins:
        if rank <= bin_.n:
            return bin_, rank
        rank -= bin_.n
    raise ValueError("The table changed between two scans")


def _sub_bin_exprs(value_expr: str, parent_bin: Bin) -> tuple[str, str]:
    low = f"double('{parent_bin.low!r}')"
    high = f"double('{parent_bin.high!r}')"
    bin_expr = (
        f"rint(({value_expr} - {low}) / ({high} - {low}) * {_PARTS_PER_REFINEMENT})"
    )
    return value_expr, f"IF({value_expr} BETWEEN {low} AND {high}, {bin_expr}, NULL)"


def _compute_histograms(
    df: DataFrame, specs: Sequence[tuple[str, str]]
) -> list[list[Bin]]:
    """Compute a histogram for each (value, bin number) expression pair, skipping values with a null bin number."""
    stack_args = ", ".join(
        f"{index}, {value_expr}, {bin_expr}"
        for index, (value_expr, bin_expr) in enumerate(specs)
    )
    agg_columns = aliased_columns(
        low="min(v)",
        high="max(v)",
        n="count(*)",
        total="sum(v)",
        m2="var_pop(v) * count(*)",
    )
    binned_df = df.selectExpr(
        f"stack({len(specs)}, {stack_args}) AS (subject, v, number)"
    ).filter("number IS NOT NULL")
    table = (
        binned_df.groupBy("subject", "number")
        .agg(*agg_columns)
        .toArrow()
        .sort_by("number")
        .drop_columns("number")
    )
    bins_by_spec = defaultdict(list)
    for index, *bin_stats in zip(*table.to_pydict().values()):
        bins_by_spec[index].append(Bin(*bin_stats))
    return [bins_by_spec[index] for index in range(len(specs))]
