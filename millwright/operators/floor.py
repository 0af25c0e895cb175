"""Spatial analysis of faults on the factory floor."""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame

from millwright.functions.clock import hour_start
from millwright.functions.sql import aliased_columns, present, struct_of
from millwright.operators.graph import connected_components
from millwright.operators.skew import salted_join
from millwright.sources.workspace import checkpoint_rows

AXES = ("x", "y", "z")


def find_pairs_within_radius(
    points: DataFrame, radius: int, same: Sequence[str] = ()
) -> DataFrame:
    """Return point pairs (structs ``a`` and ``b``) at most ``radius`` apart that match on the ``same`` columns.

    The result includes both orderings of each pair, and self-pairs. Points are bucketed into a grid
    of cubic cells two radii wide, so all neighbours of a point fall within eight cells. Joining on
    those cells avoids comparing every pair of points.
    """
    cell_size = 2 * radius
    point_struct = struct_of(column for column in points.columns if column not in same)
    indexed_points = points.selectExpr(
        *same,
        f"{point_struct} AS b",
        *(f"floor({axis} / {cell_size}) AS cube_{axis}" for axis in AXES),
    )
    probe_points = points.selectExpr(
        "*", "explode(sequence(0, 7)) AS corner"
    ).selectExpr(
        *same,
        f"{point_struct} AS a",
        *(
            f"floor((bigint({axis}) - {radius}) / {cell_size}) + getbit(corner, {bit}) AS cube_{axis}"
            for bit, axis in enumerate(AXES)
        ),
    )
    squared_distance = " + ".join(
        f"pow(bigint(a.{axis}) - b.{axis}, 2)" for axis in AXES
    )
    candidate_pairs = salted_join(
        indexed_points, probe_points, [*same, *(f"cube_{axis}" for axis in AXES)]
    )
    return candidate_pairs.filter(f"{squared_distance} <= {radius * radius}").select(
        *same, "a", "b"
    )


def neighbour_fault_pairs(readings: DataFrame, radius: int = 10) -> DataFrame:
    """Return pairs of equipment that were faulty within ``radius`` metres of each other in the same clock hour."""
    faults = readings.filter(
        f"fault_detected = 1 AND {present('equipment_id', 'reading_time', *AXES)}"
    )
    fault_positions = checkpoint_rows(
        faults.selectExpr(
            "equipment_id", f"{hour_start('reading_time')} AS hour", *AXES
        ).distinct()
    )
    return (
        find_pairs_within_radius(fault_positions, radius, same=["hour"])
        .filter("a.equipment_id < b.equipment_id")
        .groupBy(
            *aliased_columns(equipment_a="a.equipment_id", equipment_b="b.equipment_id")
        )
        .agg(
            *aliased_columns(
                shared_hours="count(DISTINCT hour)",
                first_hour="min(hour)",
                last_hour="max(hour)",
            )
        )
    )


def fault_hotspots(
    readings: DataFrame, radius: int = 10, max_readings_per_fault: int = 10
) -> DataFrame:
    """Cluster fault-prone positions into hotspots, labelling each with its hotspot's minimum position and size.

    A position is fault-prone if its fault rate is at least ``1 / max_readings_per_fault``. A hotspot is
    a connected component of these positions, with edges between those at most ``radius`` metres apart.
    """
    # Integer positions in a cell of this size are all within the radius of each other, so each cell is one node.
    cell_size = isqrt(radius * radius // 3) + 1
    cell_id_expr = (
        f"concat_ws(' ', {', '.join(f'floor({axis} / {cell_size})' for axis in AXES)})"
    )
    fault_prone_df = checkpoint_rows(
        readings.filter(present(*AXES))
        .groupBy(*AXES)
        .agg(
            *aliased_columns(
                observations="count(*)", fault_rows="count_if(fault_detected = 1)"
            )
        )
        .filter(f"{max_readings_per_fault} * fault_rows >= observations")
        .selectExpr("*", f"{cell_id_expr} AS node")
    )
    edges = (
        find_pairs_within_radius(fault_prone_df.select(*AXES, "node"), radius)
        .selectExpr("a.node AS a", "b.node AS b")
        .filter("a <= b")
    )
    labelled_df = checkpoint_rows(
        fault_prone_df.join(connected_components(edges), "node")
    )
    hotspots = labelled_df.groupBy("component").agg(
        *aliased_columns(origin=f"min({struct_of(AXES)})", hotspot_size="count(*)")
    )
    return salted_join(labelled_df, hotspots, ["component"]).selectExpr(
        *AXES,
        "observations",
        "fault_rows",
        *(f"origin.{axis} AS hotspot_{axis}" for axis in AXES),
        "hotspot_size",
    )
