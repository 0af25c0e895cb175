"""K-means clustering of equipment by mean temperature, vibration and current."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from millwright.functions.covariance import sample_stddev
from millwright.functions.numeric import finite_or_null
from millwright.functions.sql import aliased_columns, present
from millwright.sources.workspace import checkpoint_rows

_FIELDS = ("temperature_c", "vibration_ms2", "current_a")
_PROFILE = {f"avg_{field}": f"avg({finite_or_null(field)})" for field in _FIELDS}
_POINTS_PER_TASK = 500_000
_SEEDS = range(5)


def equipment_clusters(readings: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return the three means and k-means ``cluster_no`` per equipment, numbering clusters by ascending temperature.

    The means are standardised to unit variance so that no feature dominates because of its scale.
    """
    profiles = (
        readings.filter(present("equipment_id"))
        .groupBy("equipment_id")
        .agg(*aliased_columns(_PROFILE))
    )
    profiles = checkpoint_rows(profiles.filter(present(*_PROFILE)))
    num_points, *stats = profiles.selectExpr(
        "count(*)", *(f"array(avg({name}), {sample_stddev(name)})" for name in _PROFILE)
    ).collect()[0]
    scaled = [
        f"({name} - {mean!r}D) / {sd!r}D" if sd else "0D"
        for name, (mean, sd) in zip(_PROFILE, stats)
    ]
    points = profiles.selectExpr("*", f"array({', '.join(scaled)}) AS point")

    has_variance = any(sd for _, sd in stats)
    centres = (
        sorted(_fit_centroids(points, num_points, num_clusters))
        if has_variance
        else [[0.0] * len(_PROFILE)]
    )
    distances = f"array({', '.join(map(_squared_distance, centres))})"
    return points.selectExpr(
        *profiles.columns,
        f"int(array_position({distances}, array_min({distances}))) AS cluster_no",
    )


def _squared_distance(centre: Sequence[float]) -> str:
    return " + ".join(
        f"pow(point[{axis}] - {value!r}D, 2)" for axis, value in enumerate(centre)
    )


def _fit_centroids(
    points: DataFrame, num_points: int, num_clusters: int
) -> list[list[float]]:
    """Fit k-means and return the centroids of non-empty clusters, retrying with new seeds if there are too few."""
    # MLlib's initialisation depends on row position, so fix the partitioning and sort order for reproducible results.
    ordered = points.repartition(
        1 + num_points // _POINTS_PER_TASK, "equipment_id"
    ).sortWithinPartitions("equipment_id")
    vectors = checkpoint_rows(
        ordered.select(array_to_vector("point").alias("features"))
    )
    best_centres = []
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters, seed=seed, initSteps=num_clusters, maxIter=200, tol=1e-6
        ).fit(vectors)
        centres = [
            centre.tolist()
            for centre, n in zip(model.clusterCenters(), model.summary.clusterSizes)
            if n
        ]
        best_centres = max(best_centres, centres, key=len)
        if len(best_centres) == num_clusters or model.summary.trainingCost == 0:
            break
    return best_centres
