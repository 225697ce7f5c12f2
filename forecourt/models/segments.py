"""Market segments: k-means over price, mileage and model year."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, floor, lit

from forecourt.functions.numbers import clamp
from forecourt.workspace import checkpoint

NUM_SEGMENTS = 8
# (min, max, scale) per feature: values are clamped to the range, then divided by the scale.
AXES = {
    "price": (0, 100_000, 10_000),
    "mileage": (0, 250_000, 40_000),
    "model_year": (2000, 2025, 3),
}

_CELLS_PER_UNIT = 8
_SEED = 7


def assign_segments(vehicles: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each vehicle's id, scaled features (`point`) and `segment_no` (1 to `num_segments`).

    K-means trains on the weighted centroids of the cells of a fine grid. Clamping bounds the number
    of cells, which makes the training cost independent of the inventory size.
    """
    point = array(
        *[clamp(axis, low, high) / scale for axis, (low, high, scale) in AXES.items()]
    )
    points = checkpoint(vehicles.select("vehicle_id", point.alias("point")))
    coordinates = [col("point")[index] for index in range(len(AXES))]
    cells = checkpoint(
        points.groupBy(
            *[floor(coordinate * _CELLS_PER_UNIT) for coordinate in coordinates]
        )
        .agg(array(*map(avg, coordinates)).alias("point"), count("*").alias("cars"))
        .select("point", "cars")
    )
    if cells.isEmpty():
        return points.withColumn("segment_no", lit(1))
    estimator = KMeans(k=num_segments, weightCol="cars", seed=_SEED, tol=0.02)
    model = estimator.fit(cells.withColumn("features", array_to_vector("point")))
    predictions = model.transform(
        points.withColumn("features", array_to_vector("point"))
    )
    return predictions.select(
        *points.columns, (col("prediction") + 1).alias("segment_no")
    )


def segment_centres(assignments: DataFrame) -> DataFrame:
    """Return the size of each segment and its mean price, mileage and model year."""
    means = [
        (avg(col("point")[index]) * scale).alias(axis)
        for index, (axis, (_, _, scale)) in enumerate(AXES.items())
    ]
    return assignments.groupBy("segment_no").agg(
        count("*").alias("segment_size"), *means
    )
