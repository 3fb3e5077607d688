"""Climate classification: k-means on each station's annual profile of minimum and maximum temperature."""

import json

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    collect_list,
    expr,
    flatten,
    from_json,
    lit,
    max_by,
    month,
    size,
    sort_array,
    struct,
)

from stationflow.operators.numbering import with_row_numbers

N_CLUSTERS = 4
PROFILE_LENGTH = 24

# Once no centroid moves more than this tolerance, no station is closer to another centroid by more than twice it.
CONVERGENCE_TOLERANCE_CELSIUS = 0.004

# Round averages so that identical records give identical profiles regardless of summation order.
DECIMALS = 9
PROFILE_TOLERANCE_CELSIUS = 1e-7

Centroids = dict[int, np.ndarray]


def compute_station_profiles(daily: DataFrame) -> DataFrame:
    """Compute each station's mean minimum and maximum per calendar month, dropping incomplete profiles."""
    monthly_means = daily.groupBy("id", month("day").alias("month")).agg(
        array(F.round(avg("t_min"), DECIMALS), F.round(avg("t_max"), DECIMALS)).alias(
            "averages"
        )
    )
    profile = array_compact(
        flatten(sort_array(collect_list(struct("month", "averages")))["averages"])
    )
    return (
        monthly_means.groupBy("id")
        .agg(profile.alias("profile"))
        .filter(size("profile") == PROFILE_LENGTH)
        .withColumn(
            "profile_mean",
            expr(f"aggregate(profile, 0D, (sum, t) -> sum + t) / {PROFILE_LENGTH}"),
        )
    )


def cluster_stations(daily: DataFrame, n_clusters: int = N_CLUSTERS) -> DataFrame:
    """Return each station's `cluster`, numbered from coldest to warmest, and its `distance` to the centroid.

    Lloyd's algorithm is initialized with equal-sized groups ordered by mean temperature. Unlike random
    initialization, this is deterministic, and the result is never worse than that initial grouping. Only centroids
    are collected to the driver. Fewer than `n_clusters` are returned only if there are fewer distinct profiles.
    """
    profiles = with_row_numbers(
        compute_station_profiles(daily), ["profile_mean", "id"], "rank"
    )
    group_size, remainder = divmod(profiles.count(), n_clusters)
    rank_bounds = [
        group_size * group + min(group, remainder) for group in range(1, n_clusters)
    ]
    initial_group = sum(
        ((col("rank") > bound).cast("int") for bound in rank_bounds), lit(0)
    )

    centroids = _compute_centroids(profiles.withColumn("group", initial_group))
    while True:
        assigned = _with_distances(profiles, centroids).withColumn(
            "group", expr("array_min(distances).group")
        )
        previous, centroids = centroids, _compute_centroids(assigned)
        if any(
            np.linalg.norm(centroid - previous[group]) > CONVERGENCE_TOLERANCE_CELSIUS
            for group, centroid in centroids.items()
        ):
            continue
        clustered = _with_distances(assigned, centroids).selectExpr(
            "id",
            "profile",
            "profile_mean",
            "inline(filter(distances, centre -> centre.group = group))",
        )
        farthest_profile = (
            _find_farthest_profile(clustered) if len(centroids) < n_clusters else None
        )
        if farthest_profile is None:
            return clustered.select("id", "profile_mean", "cluster", "distance")
        centroids[max(centroids) + 1] = np.array(farthest_profile)


def _compute_centroids(assigned: DataFrame) -> Centroids:
    """Return the mean profile of each non-empty `group`, coldest first."""
    mean_profile = expr(
        "array({})".format(
            ", ".join(f"avg(profile[{i}])" for i in range(PROFILE_LENGTH))
        )
    )
    means = assigned.groupBy("group").agg(mean_profile.alias("centre")).collect()
    means.sort(key=lambda row: (round(sum(row.centre), DECIMALS), row.group))
    return {row.group: np.array(row.centre) for row in means}


def _with_distances(profiles: DataFrame, centroids: Centroids) -> DataFrame:
    """Add a `distances` array with the Euclidean `distance`, `cluster` index and `group` for each centroid."""
    centroids_json = json.dumps(
        [
            {"group": group, "profile": centroid.tolist()}
            for group, centroid in centroids.items()
        ]
    )
    centroids_col = from_json(
        lit(centroids_json), "array<struct<group: int, profile: array<double>>>"
    )
    distances = expr("""transform(centres, (centre, cluster) -> struct(
               sqrt(aggregate(zip_with(profile, centre.profile, (a, b) -> a - b), 0D, (sum, d) -> sum + d * d))
                   AS distance,
               cluster AS cluster,
               centre.group AS group))""")
    return profiles.withColumn("centres", centroids_col).withColumn(
        "distances", distances
    )


def _find_farthest_profile(clustered: DataFrame) -> list[float] | None:
    """Return the profile farthest from its centroid to reseed an empty cluster, or None if all are within tolerance."""
    candidates = clustered.filter(col("distance") > PROFILE_TOLERANCE_CELSIUS)
    return candidates.agg(max_by("profile", struct("distance", "id"))).first()[0]
