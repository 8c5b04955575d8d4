"""Cluster names into generations by their distribution of births across decades."""

from __future__ import annotations

import json

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, from_json, lit, posexplode

from tallyframe.cluster import materialize
from tallyframe.operators.names import (
    sum_array,
    build_decade_sum_exprs,
    drop_null_names,
)
from tallyframe.sinks.files import overwrite_table


def compute_decade_profiles(sheets: DataFrame) -> DataFrame:
    """Return ``(given_name, people, profile)`` for each name with a positive count.

    ``profile`` holds the fraction of the name's total count in each decade.
    """
    return (
        drop_null_names(sheets)
        .groupBy("given_name")
        .agg(array(*map(expr, build_decade_sum_exprs(sheets))).alias("profile"))
        .withColumn("people", sum_array("profile"))
        .filter("people > 0")
        .select(
            "given_name",
            "people",
            expr("transform(profile, n -> n / people) AS profile"),
        )
    )


def train_generation_model(sheets: DataFrame, output: str, k: int = 8) -> DataFrame:
    """Cluster the decade profiles with k-means and save the centroids as ``(cluster_id, centre)``.

    Names are weighted equally, regardless of count. Returns ``(given_name, people, cluster_id)``.
    """
    profiles_df = materialize(compute_decade_profiles(sheets)).withColumn(
        "features", array_to_vector("profile")
    )
    min_profile, max_profile = profiles_df.agg(
        F.min("profile"), F.max("profile")
    ).collect()[0]
    if min_profile == max_profile:
        # MLlib requires at least two distinct points.
        centroids = [min_profile] if min_profile else []
        clustered_df = profiles_df.withColumn("cluster_id", lit(0))
    else:
        model = KMeans(
            k=k, seed=0, maxIter=100, tol=0.01, predictionCol="cluster_id"
        ).fit(profiles_df)
        centroids = [c.tolist() for c in model.clusterCenters()]
        clustered_df = model.transform(profiles_df)
    indexed_centroids = posexplode(
        from_json(lit(json.dumps(centroids)), "array<array<double>>")
    )
    single_row_df = sheets.sparkSession.range(1, numPartitions=1)
    overwrite_table(
        single_row_df.select(indexed_centroids.alias("cluster_id", "centre")), output
    )
    return clustered_df.select("given_name", "people", "cluster_id")
