"""Customer segmentation using k-means on each customer's share of units per division."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    isnotnull,
    lit,
    sqrt,
    transform,
    when,
    zip_with,
)

from ingot.functions.numbers import total
from ingot.operators.joins import lookup
from ingot.plans.star import StarSchema
from ingot.runtime import run_in_parallel, materialize

_MAX_DIVISIONS = 1000


def _squared_distance(point: Column | str, centroid: Column | str) -> Column:
    diffs = zip_with(point, centroid, lambda x, y: x - y)
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)


def _fit_centroids(
    profiles: DataFrame, num_segments: int, restarts: int
) -> list[list[float]]:
    """Fit k-means with several seeds, since it converges to a local optimum, and return the lowest-cost centroids."""
    if profiles.isEmpty():
        return []
    features = profiles.select(array_to_vector("profile").alias("features"))
    fit_tasks = [
        partial(KMeans(k=num_segments, seed=seed).fit, features)
        for seed in range(restarts)
    ]
    best_model = min(
        run_in_parallel(profiles.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(
        (centroid.tolist() for centroid in best_model.clusterCenters()), reverse=True
    )


def segment_customers(
    star: StarSchema, num_segments: int = 6, restarts: int = 4
) -> DataFrame:
    """Assign each customer with purchases to a segment and compute their distance to its mean profile."""
    product_divisions = (
        star.read("dim_products").select("product_code", "division").dropna()
    )
    # Each division is one dimension of the feature vector. There are few enough to collect to the driver.
    divisions = sorted(
        row.division
        for row in product_divisions.select("division")
        .distinct()
        .take(_MAX_DIVISIONS + 1)
    )
    if len(divisions) > _MAX_DIVISIONS:
        raise ValueError(
            f"a customer's profile can span at most {_MAX_DIVISIONS} divisions"
        )
    quantity = col("sold_quantity")
    shares = [
        total(when(col("division") == name, quantity)) / F.sum(quantity)
        for name in divisions
    ]
    purchases = star.facts.filter(isnotnull("customer_code") & (quantity > 0))
    profiles = materialize(
        lookup(purchases, product_divisions, ["product_code"], "inner")
        .groupBy("customer_code")
        .agg(
            F.sum(quantity).alias("units"),
            array(*shares).cast("array<double>").alias("profile"),
        )
    )

    centroids = lit(_fit_centroids(profiles, num_segments, restarts)).cast(
        "array<array<double>>"
    )
    assigned = profiles.withColumn(
        "distances",
        transform(centroids, lambda centroid: _squared_distance("profile", centroid)),
    ).withColumn(
        "segment", (array_position("distances", array_min("distances")) - 1).cast("int")
    )
    mean = array(*(avg(col("profile")[index]) for index in range(len(divisions)))).cast(
        "array<double>"
    )
    return lookup(
        assigned, assigned.groupBy("segment").agg(mean.alias("mean")), ["segment"]
    ).select(
        "customer_code",
        "units",
        "segment",
        sqrt(_squared_distance("profile", "mean")).alias("distance"),
    )
