"""Cluster request locations into compact service zones."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.session import materialize

logger = logging.getLogger(__name__)

# Resolution of the grid used to fit centroids, in cells per degree. Each cell is about 100 m wide.
GRID_PER_DEGREE = 1000


def fit_centroids(
    points: DataFrame, n_zones: int, seed: int = 0
) -> list[tuple[float, float]]:
    """Fit at most ``n_zones`` centroids with k-means and return them sorted from south to north.

    All points are pre-aggregated into grid cell means weighted by point count, so an iteration costs
    the same for a billion requests as for a million over the same area.
    """
    coordinate_cols = ("latitude", "longitude")
    cells = materialize(
        points.groupBy(
            *(F.floor(F.col(name) * GRID_PER_DEGREE) for name in coordinate_cols)
        )
        .agg(
            F.array(*map(F.avg, coordinate_cols)).alias("mean"),
            F.count("*").alias("weight"),
        )
        .select(array_to_vector(F.col("mean")).alias("features"), "weight")
    )
    centroids = [cell.features for cell in cells.head(n_zones + 1)]
    if len(centroids) > n_zones:
        model = KMeans(
            k=n_zones,
            weightCol="weight",
            seed=seed,
            maxIter=20,
            tol=0.25 / GRID_PER_DEGREE,
        ).fit(cells)
        logger.info(
            "Zones leave a sum of %s squared degrees between cells and centres",
            model.summary.trainingCost,
        )
        centroids = model.clusterCenters()
    return sorted(
        {(float(latitude), float(longitude)) for latitude, longitude in centroids}
    )


def assign_zones(points: DataFrame, centroids: list[tuple[float, float]]) -> DataFrame:
    """Add the ``zone`` index and coordinates of each point's nearest centroid, by distance in degrees."""
    sq_dists = (
        F.expr(f"pow(latitude - ({lat!r}D), 2) + pow(longitude - ({lon!r}D), 2)")
        for lat, lon in centroids
    )
    latitudes, longitudes = (
        F.lit([centroid[axis] for centroid in centroids]).cast("array<double>")
        for axis in (0, 1)
    )
    return (
        points.withColumn("distances", F.array(*sq_dists).cast("array<double>"))
        .withColumn(
            "zone",
            (F.array_position("distances", F.array_min("distances")) - 1).cast("int"),
        )
        .withColumns(
            {
                "centre_latitude": latitudes[F.col("zone")],
                "centre_longitude": longitudes[F.col("zone")],
            }
        )
        .drop("distances")
    )
