"""Author analytics: repeat offences, comment edits and display name history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagpost.functions.instants import utc_day
from flagpost.functions.labels import is_service_hate, is_service_scored
from flagpost.functions.ordering import first_by, last_by
from flagpost.operators.layout import with_range_blocks
from flagpost.session import checkpoint_dataframe


def repeat_offenders(comments: DataFrame, min_offences: int = 3) -> DataFrame:
    """Return authors with at least ``min_offences`` deduplicated hate comments, along with their latest name."""
    offenders = (
        comments.filter(is_service_hate())
        .select("user_id", "video_id", "timestamp")
        .dropna()
        .distinct()
        .groupBy("user_id")
        .agg(
            F.count("*").alias("offences"),
            F.count_distinct("video_id").alias("videos"),
            F.count_distinct(utc_day("timestamp")).alias("active_days"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
        .filter(F.col("offences") >= min_offences)
    )
    latest_names = (
        comments.dropna(subset="user_name")
        .groupBy("user_id")
        .agg(last_by("user_name", "received_at", "record_id").alias("user_name"))
    )
    return latest_names.join(offenders, "user_id", "right")


def label_changing_edits(comments: DataFrame) -> DataFrame:
    """Find comments edited from non-hate to hate (``turned_hateful``) or the reverse (``toned_down``).

    Rows with the same video, author and timestamp are versions of one comment. The first and last versions received
    are compared, ignoring any without text or a score.
    """
    comment_key = ["video_id", "user_id", "timestamp"]
    version = F.struct(
        "received_at", "record_id", "text", is_service_hate().alias("hateful")
    )
    return (
        comments.filter(is_service_scored())
        .dropna(subset=[*comment_key, "text"])
        .groupBy(*comment_key)
        .agg(F.min(version).alias("original"), F.max(version).alias("edited"))
        .filter("original.text <> edited.text AND original.hateful <> edited.hateful")
        .selectExpr(
            *comment_key,
            "if(edited.hateful, 'turned_hateful', 'toned_down') AS change",
            "original.text AS original_text",
            "edited.text AS edited_text",
            "edited.record_id",
        )
    )


def name_history(comments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each author's display names, with runs of the same name numbered from 1.

    Runs are first detected within range blocks of the sorted comments, which spreads high-volume authors across
    tasks. Segments of a run that spans a block boundary are then merged by assigning them the same run number.
    """
    sort_keys = ("timestamp", "record_id")
    named_comments = comments.select(
        "user_id", "user_name", *sort_keys, is_service_hate().alias("hateful")
    ).dropna()
    block_window = Window.partitionBy("user_id", "block").orderBy(*sort_keys)
    name_changed = ~F.lag("user_name").over(block_window).eqNullSafe(F.col("user_name"))
    segments = checkpoint_dataframe(
        with_range_blocks(named_comments, "user_id", *sort_keys)
        .withColumn("piece", F.count_if(name_changed).over(block_window))
        .groupBy("user_id", "block", "piece", "user_name")
        .agg(
            F.min("timestamp").alias("start"),
            F.count("*").alias("comments"),
            F.count_if("hateful").alias("hate"),
        )
    )

    # Offset a block's run numbers by the segment count of earlier blocks, minus one per boundary that a run crosses.
    user_window = Window.partitionBy("user_id").orderBy("block")
    same_run = (F.lag("last_name").over(user_window) == F.col("first_name")).cast("int")
    offsets = (
        segments.groupBy("user_id", "block")
        .agg(
            F.count("*").alias("pieces"),
            first_by("user_name", "piece").alias("first_name"),
            last_by("user_name", "piece").alias("last_name"),
        )
        .select(
            "user_id",
            "block",
            F.sum(F.lag("pieces").over(user_window) - same_run)
            .over(user_window)
            .alias("offset"),
        )
        .dropna()
    )
    # Safe to broadcast: only authors spanning a block boundary have offsets, so there are fewer offsets than blocks.
    segments_with_offsets = segments.join(
        F.broadcast(offsets), ["user_id", "block"], "left"
    ).fillna(0, ["offset"])

    # Emit each segment twice: once for its own run's aggregates, and once to set the previous run's valid_to.
    is_own_run = F.col("back") == 0
    return (
        segments_with_offsets.withColumn("back", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy(
            "user_id",
            (F.col("offset") + F.col("piece") - F.col("back"))
            .cast("int")
            .alias("run_no"),
        )
        .agg(
            F.max(F.when(is_own_run, F.col("user_name"))).alias("user_name"),
            F.min(F.when(is_own_run, F.col("start"))).alias("valid_from"),
            F.min(F.when(~is_own_run, F.col("start"))).alias("valid_to"),
            F.sum(F.when(is_own_run, F.col("comments"))).alias("comments"),
            F.sum(F.when(is_own_run, F.col("hate"))).alias("hate"),
        )
        .filter(F.col("run_no") > 0)
    )
