"""Score transactions by how rare their order, timing, repeats and log size are for their flow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventknit import storage
from eventknit.functions.times import SECOND
from eventknit.operators.correlate import label_events
from eventknit.operators.enrich import enrich
from eventknit.operators.events import is_closed, position
from eventknit.operators.quantiles import exact_percentiles
from eventknit.operators.sequences import with_running_measures, sum_preceding
from eventknit.operators.skew import broadcast_if_small
from eventknit.operators.slicing import TimeSlicing
from eventknit.spec import CorrelationSpec

NUMERIC_FEATURES = (
    "duration_seconds",
    "longest_wait_seconds",
    "n_repeats",
    "n_late",
    "log_bytes",
)
# Weight, in transactions, of the global histogram used to smooth each flow's histogram.
PRIOR_WEIGHT = 50
# Scores are quantized at this resolution for ranking. The initial slice width is 1/256 of a bit.
STEPS_PER_BIT = 2**40


def build_transaction_features(df: DataFrame, spec: CorrelationSpec) -> DataFrame:
    """Return the `status`, `type_order` and `NUMERIC_FEATURES` of each closed transaction."""
    accepted = F.col("accepted")
    event_position = position(spec, [spec.type])
    first_positions = (
        F.min(F.when(accepted & (F.col("type_bit") == 1 << index), event_position))
        for index in range(len(spec.types))
    )
    aggregates = [
        F.sort_array(F.array_compact(F.array(*first_positions))).alias("steps"),
        F.count_if(accepted).alias("n_accepted"),
        F.count_if(~accepted).alias("n_late"),
        F.sum(F.when(accepted, F.col("n_bytes")).otherwise(0)).alias("log_bytes"),
    ]
    with_sizes = df.withColumn(
        "n_bytes", F.coalesce(F.octet_length(spec.payload), F.lit(0))
    )
    transactions = (
        label_events(with_sizes, spec)
        .filter(is_closed())
        .map(lambda part: part.groupBy(spec.key, "status", "last_us").agg(*aggregates))
        .union()
    )
    times = F.col("steps.at_us")
    waits = F.transform(times, lambda at_us, index: at_us - F.get(times, index - 1))
    return transactions.select(
        spec.key,
        "status",
        F.array_join(F.col("steps")[spec.type], ">").alias("type_order"),
        ((F.col("last_us") - times[0]) / SECOND).alias("duration_seconds"),
        (F.coalesce(F.array_max(waits), F.lit(0)) / SECOND).alias(
            "longest_wait_seconds"
        ),
        (F.col("n_accepted") - F.size("steps")).alias("n_repeats"),
        "n_late",
        "log_bytes",
    )


def score_outliers(
    features: DataFrame, peer_group: str, scratch: str | None = None
) -> DataFrame:
    """Add the histogram-based outlier `score` (HBOS) in bits and its top feature, `main_reason`.

    `type_order` is binned by value and numeric features by power of two. A feature's surprisal is
    the negative log of its bin's relative frequency in the peer group. The score is their sum.
    """
    bins = {"type_order": F.col("type_order")}
    bins |= {
        name: F.floor(F.log2(F.col(name) + 1)).cast("string")
        for name in NUMERIC_FEATURES
    }

    def bin_key(feature: str) -> Column:
        return F.struct(
            peer_group, F.lit(feature).alias("trait"), bins[feature].alias("bin")
        )

    def count_by(*fields: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*(F.col("cell")[name] for name in fields))
        )

    features = storage.materialize(features, scratch)
    prior = count_by("trait", "bin") / count_by("trait")
    probability = (F.col("count") + PRIOR_WEIGHT * prior) / (
        count_by("trait", peer_group) + PRIOR_WEIGHT
    )
    bin_keys = features.select(F.explode(F.array(*map(bin_key, bins))).alias("cell"))
    model = storage.materialize(
        bin_keys.groupBy("cell")
        .count()
        .select("cell", (-F.log2(probability)).alias("surprise")),
        scratch,
    )

    scored = features
    model = broadcast_if_small(model)
    for feature in bins:
        scored = scored.withColumn("cell", bin_key(feature)).join(model, "cell")
        scored = scored.withColumnRenamed("surprise", f"surprise_{feature}")
    surprisals = {feature: F.col(f"surprise_{feature}") for feature in bins}
    contributions = (
        F.struct(bits.alias("bits"), F.lit(name).alias("trait"))
        for name, bits in surprisals.items()
    )
    return scored.select(
        *features.columns,
        sum(surprisals.values()).alias("score"),
        F.greatest(*contributions)["trait"].alias("main_reason"),
    )


def rank_outliers(scored: DataFrame, key: str, scratch: str | None = None) -> DataFrame:
    """Detect outliers per status and rank them overall, with `rank_no` 1 for the highest score.

    An outlier scores above Tukey's upper fence, Q3 + max(1.5 * IQR, 1 bit), so the number of
    outliers is not fixed. Computing the fence per status keeps expired transactions from
    dominating the result.
    """
    quartiles = exact_percentiles(
        scored, ["status"], "score", {"lower": 25, "upper": 75}
    )
    upper_fence = F.col("upper") + F.greatest(
        1.5 * (F.col("upper") - F.col("lower")), F.lit(1)
    )
    outliers = (
        enrich(scored, storage.materialize(quartiles, scratch), "status")
        .filter(F.col("score") > upper_fence)
        .withColumn("place", F.floor(-F.col("score") * STEPS_PER_BIT))
    )
    order_cols = ["place", key]
    slice_id = (
        TimeSlicing(STEPS_PER_BIT // 256)
        .fitted_to(outliers, order_cols)
        .number(outliers, order_cols)
    )
    ranked = with_running_measures(
        outliers, [], order_cols, slice_id, n_above=sum_preceding(F.lit(1))
    )
    return ranked.select((F.col("n_above") + 1).alias("rank_no"), *scored.columns)
