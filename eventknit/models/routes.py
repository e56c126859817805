"""Cluster completed transactions by when each service reported."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventknit import storage
from eventknit.functions.times import SECOND
from eventknit.operators.events import has_status
from eventknit.operators.outcomes import outcomes
from eventknit.spec import COMPLETE, CorrelationSpec


def timing_profiles(
    df: DataFrame,
    spec: CorrelationSpec,
    wait_columns: Sequence[str],
    n_profiles: int,
    scratch: str | None = None,
) -> DataFrame:
    """Return each complete transaction with its wait features and k-means cluster, `profile_no`.

    A type's wait is ln(1 + seconds) from the transaction's first event to that type's first event.
    The log transform keeps a few slow transactions from dominating the clusters.
    """
    log_waits = (
        F.log1p((F.col("firsts")[index]["at_us"] - F.col("first_us")) / SECOND).alias(
            name
        )
        for index, name in enumerate(wait_columns)
    )
    completed = outcomes(df, spec).filter(has_status(COMPLETE))
    features = storage.materialize(completed.select(spec.key, *log_waits), scratch)
    if features.isEmpty():
        return features.withColumn("profile_no", F.lit(0))
    vectors = VectorAssembler(
        inputCols=list(wait_columns), outputCol="features"
    ).transform(features)
    kmeans = KMeans(
        k=n_profiles, seed=0, maxIter=30, tol=0.01, predictionCol="profile_no"
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")
