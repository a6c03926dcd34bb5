"""Approximate aggregations using mergeable sketches. Sketch size is bounded, so skewed groups cost no extra memory."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from flagpost.functions.instants import utc_day
from flagpost.functions.labels import is_service_hate, is_service_scored
from flagpost.functions.text import bigrams, words
from flagpost.operators.cleaning import normalize
from flagpost.schemas import BINARY, LONG, build_schema

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
_REGISTER_BITS = 14
_MERGE_GROUPS = 256

DAILY_OFFENDERS = build_schema(day=DateType(), hate=LONG, offenders=BINARY)


def _author_sketch(condition: Column) -> Column:
    # HLL sketches ignore empty strings, so hash the IDs to make sure an empty ID is counted.
    author_hash = F.when(
        condition & F.col("user_id").isNotNull(), F.xxhash64("user_id")
    )
    return F.hll_sketch_agg(author_hash, _REGISTER_BITS)


def distinct_authors(comments: DataFrame) -> DataFrame:
    """Estimate distinct authors and hate authors per video (scope ``video``) and overall (scope ``all``)."""
    per_video = (
        comments.dropna(subset="video_id")
        .groupBy("video_id")
        .agg(
            F.count("*").alias("comments"),
            _author_sketch(F.lit(True)).alias("authors"),
            _author_sketch(is_service_hate()).alias("hate_authors"),
        )
    )
    overall = per_video.agg(
        F.coalesce(F.sum("comments"), F.lit(0)).alias("comments"),
        F.hll_union_agg("authors").alias("authors"),
        F.hll_union_agg("hate_authors").alias("hate_authors"),
    )
    return per_video.unionByName(overall, allowMissingColumns=True).select(
        F.when(F.col("video_id").isNull(), "all").otherwise("video").alias("scope"),
        "video_id",
        "comments",
        *[
            F.hll_sketch_estimate(name).alias(name)
            for name in ("authors", "hate_authors")
        ],
    )


def daily_offenders(comments: DataFrame) -> DataFrame:
    """Aggregate hate comments by the UTC day they were posted into a count and an HLL sketch of their authors."""
    return (
        comments.filter(is_service_hate())
        .dropna(subset=["user_id", "timestamp"])
        .groupBy(utc_day("timestamp").alias("day"))
        .agg(F.count("*").alias("hate"), _author_sketch(F.lit(True)).alias("offenders"))
    )


def rolling_offenders(
    summaries: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct offenders over rolling windows ending on each day in the :func:`daily_offenders` output.

    Summaries for the same day from multiple loads are merged, so late-arriving comments only need an extra summary.
    """
    age = F.col("age")
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("offenders")), True)
        ).alias(f"offenders_{days}d")
        for days in window_days
    ]
    return (
        summaries.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .withColumn("day", F.date_add("day", "age"))
        # An empty partial union falls back to Spark's lower default precision, so merge each day in one partition.
        .repartition("day")
        .groupBy("day")
        .agg(F.sum(F.when(age == 0, F.col("hate"))).alias("hate"), *estimates)
        .dropna(subset="hate")
    )


def _quantiles(
    column: str, percentiles: dict[str, float], relative_error: float
) -> list[Column]:
    estimates = F.percentile_approx(
        column, list(percentiles.values()), math.ceil(1 / relative_error)
    )
    return [estimates[index].alias(name) for index, name in enumerate(percentiles)]


def score_quantiles(comments: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate service score quantiles per video. A small hostile minority lowers only the lowest quantile."""
    levels = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p95": 0.95}
    return (
        comments.filter(is_service_scored() & F.col("video_id").isNotNull())
        .groupBy("video_id")
        .agg(
            F.count("*").alias("scored"),
            *_quantiles("service_score", levels, rank_error),
        )
    )


def service_latency(calls: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute call volume and latency percentiles per UTC day and outcome (the error code or ``OK``)."""
    levels = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return calls.groupBy(
        utc_day("called_at").alias("day"),
        F.coalesce("error_code", F.lit("OK")).alias("outcome"),
    ).agg(
        F.count("*").alias("calls"),
        F.count("latency_ms").alias("timed"),
        *_quantiles("latency_ms", levels, rank_error),
    )


def frequent_phrases(comments: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Find bigrams that account for at least ``min_support`` of all bigrams in hate comments.

    Only sketches are shuffled. The count error is below ``total * min_support / 4``, so the result includes every
    bigram that meets the threshold and none below half of it.
    """
    top_k = math.ceil(2 / min_support)
    max_tracked = math.ceil(12 / min_support)
    phrases = (
        normalize(comments.filter(is_service_hate()))
        .select(words(F.col("preprocessed")).alias("words"))
        .select(F.explode(bigrams(F.col("words"))).alias("phrase"))
    )
    # A two-stage merge keeps the final task's input small regardless of the number of input partitions.
    sketches = (
        phrases.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(phrase, {max_tracked})").alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant returns no rows for empty input.
    return (
        sketches.groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("total").alias("total"),
        )
        .select(F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total")
        .filter(F.col("count") >= F.col("total") * (0.75 * min_support))
        .select(
            F.col("item").alias("phrase"), F.col("count").alias("occurrences"), "total"
        )
    )
