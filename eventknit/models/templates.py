"""Learn the templates behind free-text log lines, such as `Sent <*> <num> through <*>.`

Numbers and ids are masked by rule, which turns very many lines into few distinct shapes. Among
those, words are masked where the data shows that they vary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventknit import storage
from eventknit.operators.skew import skew_join

WILDCARD = "<*>"
# A token position is a parameter if it has at least this many distinct words within a `form`.
MIN_VARIANTS = 4

_UUID_PATTERN = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
_NUMBER_PATTERN = r"(?<![\p{L}\p{N}])\p{L}*+\p{N}[\p{L}\p{N}]*+(?:\.\d++)*+"
_TOKEN_PATTERN = r"(?s)<\*>|<id>|<num>|[\p{L}\p{M}]+|."
_WORD_PATTERN = r"\A\p{L}"


def extract_line_shapes(logs: DataFrame, text_col: str) -> DataFrame:
    """Explode free-text logs into one row per non-empty `line`, with its masked `shape`."""
    line = F.trim(F.regexp_replace("line", r"\s{2,}|\t", " "))
    shape = F.regexp_replace(
        F.regexp_replace("line", _UUID_PATTERN, "<id>"), _NUMBER_PATTERN, "<num>"
    )
    return (
        logs.filter(~F.col(text_col).rlike(r"\A\s*\{"))
        .withColumn("line", F.explode(F.split(text_col, r"\R")))
        .filter(F.col("line").rlike(r"\S"))
        .withColumn("line", line)
        .withColumn("shape", shape)
        .drop(text_col)
    )


def learn_templates(
    shapes: DataFrame, service_col: str, scratch: str | None = None
) -> DataFrame:
    """Return the `template` and its hash, `template_id`, for each distinct service and `shape`.

    A service's shapes are first grouped by `form`, a hash of their tokens with words blanked out.
    Each group is split on its low-cardinality positions or, if it has none and shares no word, on
    the position with the fewest distinct words. This repeats until no group splits, and positions
    that still vary are masked. No pairwise comparison of shapes is needed.
    """
    tokens = F.regexp_extract_all("shape", F.lit(_TOKEN_PATTERN), 0)
    blanked_tokens = F.transform(
        "tokens", lambda token: F.when(token.rlike(_WORD_PATTERN), "").otherwise(token)
    )
    model = shapes.select(service_col, "shape").distinct().withColumn("tokens", tokens)
    model = model.withColumn("form", F.xxhash64(service_col, blanked_tokens))
    while True:
        model = storage.materialize(model, scratch)
        positions = storage.materialize(_classify_token_positions(model), scratch)
        with_positions = skew_join(model, positions, "form")
        if positions.filter(F.size("telling") > 0).isEmpty():
            break
        split_tokens = F.filter(
            "tokens", lambda _, index: F.array_contains("telling", index)
        )
        model = with_positions.withColumn(
            "form", F.xxhash64("form", split_tokens)
        ).select(model.columns)

    def mask_token(token: Column, index: Column) -> Column:
        return F.when(F.array_contains("varying", index), WILDCARD).otherwise(token)

    template = F.array_join(F.transform("tokens", mask_token), "")
    return with_positions.select(
        service_col,
        "shape",
        template.alias("template"),
        F.md5(template).alias("template_id"),
    )


def _classify_token_positions(model: DataFrame) -> DataFrame:
    """Return the token positions to split on (`telling`) and to mask (`varying`) per `form`."""
    n_words = F.col("n_words")
    token_index = F.col("place")
    split_positions = F.collect_list(
        F.when(n_words.between(2, MIN_VARIANTS - 1), token_index)
    )
    fallback_positions = F.array(F.min_by(token_index, F.struct(n_words, token_index)))
    return (
        model.select("form", F.posexplode("tokens").alias("place", "token"))
        .filter(F.col("token").rlike(_WORD_PATTERN))
        .groupBy("form", "place")
        .agg(F.countDistinct("token").alias("n_words"))
        .groupBy("form")
        .agg(
            F.when(F.min(n_words) >= MIN_VARIANTS, fallback_positions)
            .otherwise(split_positions)
            .alias("telling"),
            F.collect_list(F.when(n_words >= MIN_VARIANTS, token_index)).alias(
                "varying"
            ),
        )
    )
