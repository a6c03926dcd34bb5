"""Hate counts and rates by video, search keyword and time period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagpost.functions.instants import HOUR, period_number, period_start, utc_day
from flagpost.functions.labels import is_service_hate, is_service_scored
from flagpost.operators.layout import lookup
from flagpost.operators.searches import select_videos
from flagpost.session import written


def by_video(comments: DataFrame) -> DataFrame:
    """Compute hate metrics, unscored count and mean score per video. Rates cover scored comments only."""
    return comments.groupBy("video_id").agg(
        F.count("*").alias("comments"),
        F.count_if(is_service_hate()).alias("hate"),
        F.count_if(~is_service_scored()).alias("unscored"),
        F.count_distinct(F.when(is_service_hate(), F.col("user_id"))).alias(
            "hate_authors"
        ),
        F.try_divide(
            F.count_if(is_service_hate()), F.count_if(is_service_scored())
        ).alias("hate_rate"),
        F.avg(F.when(is_service_scored(), F.col("service_score"))).alias("mean_score"),
    )


def by_keyword(searches: DataFrame, comments: DataFrame) -> DataFrame:
    """Aggregate hate metrics over the videos selected for each lowercased, trimmed search keyword."""
    searches = searches.withColumn("keyword", F.trim(F.lower("query")))
    video_counts = comments.groupBy("video_id").agg(
        F.count_if(is_service_scored()).alias("scored"),
        F.count_if(is_service_hate()).alias("hate"),
    )
    selected = select_videos(searches).select("keyword", "video_id")
    # Add a row with a null video_id per keyword to retain keywords with no selected videos.
    keyword_videos = written(
        selected.unionByName(
            searches.select("keyword"), allowMissingColumns=True
        ).distinct()
    )
    hate_sort_key = F.when(
        F.col("hate") > 0, F.struct((-F.col("hate")).alias("rank"), "video_id")
    )
    return (
        lookup(keyword_videos, video_counts, ["video_id"], "left")
        .fillna(0, ["scored", "hate"])
        .groupBy("keyword")
        .agg(
            F.count("video_id").alias("videos"),
            F.sum("scored").alias("scored"),
            F.sum("hate").alias("hate"),
            F.try_divide(F.sum("hate"), F.sum("scored")).alias("hate_rate"),
            F.min(hate_sort_key)["video_id"].alias("worst_video_id"),
        )
    )


def daily_trend(comments: DataFrame) -> DataFrame:
    """Compute the daily and rolling seven-day hate rates and first-time offender count per UTC posting date."""
    dated_comments = comments.dropna(subset="timestamp").withColumn(
        "day", utc_day("timestamp")
    )
    daily_counts = dated_comments.groupBy("day").agg(
        F.count("*").alias("comments"),
        F.count_if(is_service_scored()).alias("scored"),
        F.count_if(is_service_hate()).alias("hate"),
    )
    # Explode each day into the seven rolling windows that contain it. The row with age 0 supplies the daily counts.
    current_day_aggs = {
        name: F.max(F.when(F.col("age") == 0, F.col(name)))
        for name in ("comments", "scored", "hate")
    }
    trend = (
        daily_counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            *[agg.alias(name) for name, agg in current_day_aggs.items()],
            F.try_divide(current_day_aggs["hate"], current_day_aggs["scored"]).alias(
                "hate_rate"
            ),
            F.try_divide(F.sum("hate"), F.sum("scored")).alias("hate_rate_7d"),
        )
        .dropna(subset="comments")
    )
    new_offenders = (
        dated_comments.filter(is_service_hate() & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("day").alias("day"))
        .groupBy("day")
        .agg(F.count("*").alias("new_offenders"))
    )
    return trend.join(new_offenders, "day", "left").fillna(0, ["new_offenders"])


def detect_spikes(
    comments: DataFrame, min_hate: int = 3, factor: int = 4, prior_hours: int = 24
) -> DataFrame:
    """Find hours when a video's hate count reaches ``min_hate`` and exceeds ``factor`` times its prior hourly mean."""
    hourly_counts = (
        comments.filter(is_service_hate())
        .dropna(subset=["video_id", "timestamp"])
        .groupBy("video_id", period_number("timestamp", HOUR).alias("hour"))
        .agg(F.count("*").alias("hate"), F.count_distinct("user_id").alias("authors"))
    )
    # Pre-aggregation limits the window to one row per hour, regardless of a video's comment volume.
    lookback_window = (
        Window.partitionBy("video_id").orderBy("hour").rangeBetween(-prior_hours, -1)
    )
    return hourly_counts.select(
        "video_id",
        period_start(F.col("hour"), HOUR).alias("hour_start"),
        "hate",
        F.coalesce(F.sum("hate").over(lookback_window), F.lit(0)).alias("prior_hate"),
        "authors",
    ).filter(
        (F.col("hate") >= min_hate)
        & (F.col("hate") * prior_hours > F.col("prior_hate") * factor)
    )
