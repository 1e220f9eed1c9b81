"""Segment SKUs by their day-of-week sales profiles."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_list,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    weekday,
    when,
)

from panelcast.functions.numbers import log1p_positive
from panelcast.operators.skew import Lookup

WEEKDAYS = range(7)
K_MEANS_MAX_ITERATIONS = 50
# Distances that agree to this many decimals are tied.
DISTANCE_DECIMALS = 9
# Approximate size in bytes of the page of centroids compared with a profile in one row.
PAGE_BYTES = 256 * 2**10


def build_weekday_profiles(history_df: DataFrame) -> DataFrame:
    """Return each SKU's latest segment and ``profile``: ln(1 + mean qty) for Monday to Sunday."""
    means = (avg(when(weekday("sale_date") == day, col("qty"))) for day in WEEKDAYS)
    return (
        history_df.where("qty IS NOT NULL")
        .groupBy("sku")
        .agg(
            array(*map(log1p_positive, means)).alias("profile"),
            max_by("cluster_id", "sale_date").alias("cluster_id"),
        )
    )


def cluster_profiles(
    profiles_df: DataFrame, num_segments: int, seed: int = 0
) -> tuple[DataFrame, int]:
    """Run k-means on materialized profiles to get ``new_cluster_id`` and centroid ``distance``.

    Also returns the iteration count, which is ``K_MEANS_MAX_ITERATIONS`` if k-means did not
    converge.
    """
    features_df = profiles_df.select(
        "sku", "profile", array_to_vector("profile").alias("features")
    )
    # MLlib fails unless it can initialize at least two centroids.
    if (
        num_segments == 1
        or profiles_df.select("profile").distinct().limit(2).count() < 2
    ):
        assigned_df = features_df.withColumn("new_cluster_id", lit(0))
        num_iterations = 0
    else:
        k_means = KMeans(
            k=num_segments,
            seed=seed,
            maxIter=K_MEANS_MAX_ITERATIONS,
            tol=0.01,
            predictionCol="new_cluster_id",
        )
        model = k_means.fit(features_df)
        assigned_df = model.transform(features_df)
        num_iterations = model.summary.numIter
    centroids = Lookup.of(_compute_centroids(assigned_df, "new_cluster_id"))
    distance = _distance(col("profile"), col("center")).alias("distance")
    joined_df = centroids.attach(assigned_df, ["new_cluster_id"])
    return (
        joined_df.select("sku", "profile", "new_cluster_id", distance),
        num_iterations,
    )


def assign_nearest_segments(profiles_df: DataFrame) -> DataFrame:
    """Assign each materialized profile to the existing segment with the nearest centroid.

    Centroids are collected into array pages (usually just one) and searched with array functions,
    which avoids producing a row for every SKU-segment pair.
    """
    centroids = Lookup.of(
        _compute_centroids(profiles_df.where("cluster_id IS NOT NULL"), "cluster_id")
    )
    page_count = max(1, math.ceil(centroids.size / PAGE_BYTES))
    page = pmod(F.hash("cluster_id"), lit(page_count)).alias("page")
    entries = collect_list(struct("cluster_id", "center")).alias("entries")
    pages = centroids.transform(lambda df: df.groupBy(page).agg(entries))

    def score_centroid(entry: Column) -> Column:
        distance = _distance(col("profile"), entry.center)
        return struct(
            F.round(distance, DISTANCE_DECIMALS),
            entry.cluster_id.alias("nearest_cluster_id"),
            distance.alias("distance"),
        )

    paged_df = profiles_df.withColumn(
        "page", explode(sequence(lit(0), lit(page_count - 1)))
    )
    nearest_df = pages.attach(paged_df, ["page"], "left").withColumn(
        "best", array_min(transform("entries", score_centroid))
    )
    if page_count > 1:
        nearest_df = nearest_df.groupBy("sku", "cluster_id").agg(
            F.min("best").alias("best")
        )
    return nearest_df.select(
        "sku", "cluster_id", "best.nearest_cluster_id", "best.distance"
    )


def _compute_centroids(profiles_df: DataFrame, key: str) -> DataFrame:
    means = (avg(col("profile")[day]) for day in WEEKDAYS)
    return profiles_df.groupBy(key).agg(array(*means).alias("center"))


def _distance(profile: Column, centroid: Column) -> Column:
    """Return the squared Euclidean distance."""
    return sum((profile[day] - centroid[day]) ** 2 for day in WEEKDAYS)
