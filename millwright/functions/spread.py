"""Mergeable moments for computing the mean and standard deviation.

A moments struct holds the count ``n``, the ``mean`` and the sum of squared deviations ``m2``;
null represents an empty group. Merging uses the parallel variance algorithm of Chan, Golub and
LeVeque (1979), which avoids the catastrophic cancellation of a naive sum of squares.
"""

NULL_MOMENTS = "CAST(NULL AS struct<n: bigint, mean: double, m2: double>)"


def spread(n: str, mean: str, m2: str) -> str:
    """Build a moments struct from its three fields."""
    return f"named_struct('n', {n}, 'mean', {mean}, 'm2', {m2})"


def aggregate_moments(value: str) -> str:
    """Aggregate a group's values into a moments struct."""
    return spread(
        f"count({value})", f"avg({value})", f"var_pop({value}) * count({value})"
    )


def merged(a: str, b: str) -> str:
    """Merge two moments structs. If one is null, return the other."""
    n = f"({a}.n + {b}.n)"
    delta = f"({b}.mean - {a}.mean)"
    weight_b = f"({b}.n / {n})"
    combined = spread(
        n,
        f"{a}.mean + {delta} * {weight_b}",
        f"{a}.m2 + {b}.m2 + {delta} * {delta} * {a}.n * {weight_b}",
    )
    return (
        f"CASE WHEN {a} IS NULL THEN {b} WHEN {b} IS NULL THEN {a} ELSE {combined} END"
    )


def merge_moments(moments_array: str, finish: str = "total -> total") -> str:
    """Merge an array of moments structs and apply the SQL lambda ``finish`` to the result."""
    return f"aggregate({moments_array}, {NULL_MOMENTS}, (total, part) -> {merged('total', 'part')}, {finish})"
