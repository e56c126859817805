"""Predict, at a transaction's first event, whether it will expire and how long it will take.

Both models are linear over hashed features such as `channel=web`. Model size is therefore fixed
regardless of the number of tenants, builds or words, and unseen values need no special handling.
"""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventknit import storage
from eventknit.functions.times import HOUR, SECOND, floor_to_multiple
from eventknit.operators.contexts import with_context_as_of
from eventknit.operators.events import has_status, position, get_valid_events
from eventknit.operators.outcomes import outcomes
from eventknit.spec import EXPIRED, SERVICE_LOGS

DURATION_FEATURES = ("first_type", "flow_name", "channel", "is_retry")
# Nearly all transactions expire during an outage. `hour_start` absorbs that effect in training and
# never recurs, whereas an hour-of-day feature would predict the same outage the next day.
EXPIRY_FEATURES = (*DURATION_FEATURES, "tenant_id", "build", "log_code", "hour_start")
# Precision of the Gaussian prior on each weight (L2 regularization). It shrinks rare terms toward
# the average, and its influence decreases as the training set grows.
PRIOR_PRECISION = 4


def build_first_event_features(logs: DataFrame, contexts: DataFrame) -> DataFrame:
    """Return one row per transaction with its outcome and its features as of the first event."""
    event_fields = F.struct("event_type", "instance_id", "event_ts", "payload")
    first_events = (
        get_valid_events(logs, SERVICE_LOGS)
        .groupBy("transaction_id")
        .agg(F.min_by(event_fields, position(SERVICE_LOGS)).alias("first"))
        .select("transaction_id", "first.*")
    )
    payload_text = F.lower(F.coalesce("payload", F.lit("")))
    transactions = (
        outcomes(logs, SERVICE_LOGS)
        .join(first_events, "transaction_id")
        .select(
            "transaction_id",
            "status",
            "first_ts",
            "closed_at",
            (F.col("last_us") - F.col("first_us")).alias("duration_us"),
            "instance_id",
            F.least("event_ts", "first_ts").alias("logged_at"),
            F.col("event_type").alias("first_type"),
            F.regexp_extract(payload_text, r'"code"\s*:\s*("?\w+)', 1).alias(
                "log_code"
            ),
            F.array_distinct(
                F.regexp_extract_all(payload_text, F.lit(r"\p{L}+"), 0)
            ).alias("log_words"),
            floor_to_multiple(F.col("first_us"), HOUR).alias("hour_start"),
        )
    )
    normalized_contexts = contexts.withColumns(
        {"channel": F.lower(F.trim("channel")), "is_retry": F.isnotnull("retry_of")}
    )
    return with_context_as_of(
        transactions,
        normalized_contexts,
        "first_ts",
        "tenant_id",
        "flow_name",
        "channel",
        "is_retry",
    )


def forecast_expiry(closed: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Add `p_expire` to `upcoming` using a logistic regression fitted on `closed` transactions."""
    n_closed, n_expired = closed.agg(
        F.count("*"), F.count_if(has_status(EXPIRED))
    ).collect()[0]
    if n_expired in (0, n_closed):
        return upcoming.withColumn("p_expire", F.lit((n_expired + 1) / (n_closed + 2)))

    scored = _fit_and_predict(
        LogisticRegression(
            regParam=PRIOR_PRECISION / n_closed, standardization=False, maxIter=25
        ),
        closed.withColumn("label", has_status(EXPIRED).cast("double")),
        upcoming,
        terms=F.concat(_build_feature_terms(*EXPIRY_FEATURES), "log_words"),
        n_weights=2**14,
    )
    return scored.select(
        *upcoming.columns, vector_to_array("probability")[1].alias("p_expire")
    )


def forecast_duration(completed: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Add `predicted_us` to `upcoming` using a linear regression fitted on `completed` durations.

    Delays are multiplicative, so the model fits log durations. This also targets the median rather
    than the mean, which keeps the absolute error low.
    """
    n_completed, min_duration, max_duration = completed.agg(
        F.count("*"), F.min("duration_us"), F.max("duration_us")
    ).collect()[0]
    if min_duration == max_duration:
        return upcoming.withColumn("predicted_us", F.lit(float(min_duration or 0)))

    scored = _fit_and_predict(
        LinearRegression(regParam=PRIOR_PRECISION / n_completed, standardization=False),
        completed.withColumn("label", F.log1p(F.col("duration_us") / SECOND)),
        upcoming,
        terms=_build_feature_terms(*DURATION_FEATURES),
        n_weights=2**9,
    )
    predicted = F.greatest(F.expm1("prediction") * SECOND, F.lit(0.0))
    return scored.select(*upcoming.columns, predicted.alias("predicted_us"))


def _build_feature_terms(*columns: str) -> Column:
    """Build one term per column. Nulls get their own term, since missing context is informative."""
    return F.array(
        *(F.concat_ws("=", F.lit(name), F.col(name).cast("string")) for name in columns)
    )


def _fit_and_predict(
    estimator: Estimator,
    train_df: DataFrame,
    upcoming: DataFrame,
    terms: Column,
    n_weights: int,
) -> DataFrame:
    hasher = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_weights, binary=True
    )
    model = estimator.fit(hasher.transform(train_df.withColumn("terms", terms)))
    # Save and reload the model to drop its training summary, which would otherwise be serialized
    # into every task along with the SparkSession.
    with storage.scratch_folder(train_df.sparkSession, "model") as scratch_dir:
        model.save(f"{scratch_dir}/model")
        reloaded_model = type(model).load(f"{scratch_dir}/model")
    return reloaded_model.transform(
        hasher.transform(upcoming.withColumn("terms", terms))
    )
