"""Analytics on decoded alerts: per-video surges and per-author sessions, strikes and history."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagpost.functions.instants import period_number, shift_timestamp
from flagpost.functions.labels import is_service_hate
from flagpost.operators.layout import with_range_blocks, lookup
from flagpost.session import checkpoint_dataframe

SURGE_WINDOW = timedelta(minutes=60)
SURGE_SLIDE = timedelta(minutes=15)
SURGE_MIN_AUTHORS = 3
SESSION_GAP = timedelta(minutes=30)
STRIKES_TO_SUSPEND = 3
LOOKBACK_PERIOD = timedelta(hours=168)


def explode_surge_windows(alerts: DataFrame) -> DataFrame:
    """Explode each alert into one row per sliding window that contains its ``publish_time``."""
    duration, slide = (
        f"{interval.total_seconds():.0f} seconds"
        for interval in (SURGE_WINDOW, SURGE_SLIDE)
    )
    windowed = alerts.withColumn("window", F.window("publish_time", duration, slide))
    bounds = {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    return windowed.withColumns(bounds).drop("window")


def surges(
    windowed_alerts: DataFrame, min_authors: int = SURGE_MIN_AUTHORS
) -> DataFrame:
    """Aggregate alerts by video and window, keeping groups with at least ``min_authors`` distinct authors."""
    return (
        windowed_alerts.groupBy("video_id", "window_start", "window_end")
        .agg(
            F.count("*").alias("alerts"),
            F.count_distinct("user_id").alias("authors"),
            F.min("score").alias("worst_score"),
        )
        .filter(F.col("authors") >= min_authors)
    )


def sessions(alerts: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each author's alerts by ``at``, starting a new session after more than ``gap`` of inactivity.

    Alerts are pre-aggregated into time slots of length ``gap``, which cannot contain a session boundary. The window
    runs over an author's non-empty slots, so its size is bounded by the time range rather than the alert count.
    """
    activity = checkpoint_dataframe(
        alerts.groupBy(
            "user_id", period_number("at", gap).alias("slot"), "video_id"
        ).agg(
            F.min("at").alias("opens"),
            F.max("at").alias("closes"),
            F.count("*").alias("alerts"),
        )
    )
    author_window = Window.partitionBy("user_id").orderBy("slot")
    continues_session = F.col("opens") <= shift_timestamp(
        F.lag("closes").over(author_window), gap
    )
    slot_sessions = (
        activity.groupBy("user_id", "slot")
        .agg(F.min("opens").alias("opens"), F.max("closes").alias("closes"))
        .withColumn("start", F.when(continues_session, None).otherwise(F.col("opens")))
        .select("user_id", "slot", F.max("start").over(author_window).alias("first_at"))
    )
    return (
        lookup(activity, slot_sessions, ["user_id", "slot"])
        .groupBy("user_id", "first_at")
        .agg(
            F.max("closes").alias("last_at"),
            F.sum("alerts").alias("alerts"),
            F.count_distinct("video_id").alias("videos"),
        )
    )


def add_strikes(
    records: DataFrame, alerts: DataFrame, limit: int = STRIKES_TO_SUSPEND
) -> DataFrame:
    """Merge new ``alerts`` into the authors' strike ``records``, counting one strike per alert.

    The ``earliest`` column keeps only the first ``limit`` strikes, which is enough to handle late-arriving alerts.
    """
    totals = (
        alerts.select(
            "user_id",
            F.lit(1).alias("strikes"),
            F.col("publish_time").alias("last_strike_at"),
        )
        .unionByName(records.select("user_id", "strikes", "last_strike_at"))
        .groupBy("user_id")
        .agg(
            F.sum("strikes").alias("strikes"),
            F.max("last_strike_at").alias("last_strike_at"),
        )
    )
    # Spark applies the row_number limit in each task before the shuffle, so high-volume authors do not cause skew.
    earliest_strikes = (
        alerts.select("user_id", "publish_time", "message_id")
        .unionByName(records.select("user_id", F.inline("earliest")))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("user_id").orderBy("publish_time", "message_id")
            ),
        )
        .filter(F.col("place") <= limit)
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("publish_time", "message_id"))).alias(
                "earliest"
            )
        )
    )
    suspending_strike = F.get("earliest", limit - 1)
    return totals.join(earliest_strikes, "user_id").withColumns(
        {
            "suspended_at": suspending_strike["publish_time"],
            "suspended_by": suspending_strike["message_id"],
        }
    )


def author_totals(comments: DataFrame) -> DataFrame:
    """Count each author's stored comments and hate comments."""
    return (
        comments.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("author_comments"),
            F.count_if(is_service_hate()).alias("author_hate"),
        )
    )


def author_history(
    alerts: DataFrame, comments: DataFrame, lookback: timedelta = LOOKBACK_PERIOD
) -> DataFrame:
    """Return the author's recent comment and hate counts and latest hate comment as of each distinct alert.

    A direct join would produce a Cartesian product per author. Instead, alerts and comments are unioned into one
    timeline per author, and each count is the difference in running totals between the ends of the lookback period.
    """
    is_hateful = is_service_hate()
    comment_events = comments.dropna(subset="user_id").select(
        "user_id",
        F.col("received_at").alias("at"),
        F.lit(1).alias("posted"),
        F.col("record_id").alias("id"),
        is_hateful.cast("int").alias("hated"),
    )
    lookback_bounds = F.array(
        F.struct(
            shift_timestamp("publish_time", -lookback).alias("at"),
            F.lit(-1).alias("sign"),
        ),
        F.struct(F.col("publish_time").alias("at"), F.lit(1).alias("sign")),
    )
    boundaries = (
        alerts.select("user_id", F.col("message_id").alias("id"), "publish_time")
        .distinct()
        .select(
            "user_id",
            "id",
            F.inline(lookback_bounds),
            F.lit(0).alias("posted"),
            F.lit(0).alias("hated"),
        )
    )
    # Boundary rows sort before comments with the same timestamp, so only strictly earlier comments are counted.
    sort_keys = ("at", "posted", "id")
    events = with_range_blocks(
        comment_events.unionByName(boundaries, allowMissingColumns=True),
        "user_id",
        *sort_keys,
    )
    events = events.withColumn(
        "last_hate", F.when(F.col("hated") == 1, F.struct("at", "id"))
    )
    aggs = {
        "posted": F.sum("posted"),
        "hated": F.sum("hated"),
        "last_hate": F.max("last_hate"),
    }

    prior_blocks_window = (
        Window.partitionBy("user_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = (
        events.groupBy("user_id", "block")
        .agg(*[agg.alias(name) for name, agg in aggs.items()])
        .withColumns(
            {name: agg.over(prior_blocks_window) for name, agg in aggs.items()}
        )
        .dropna(subset="posted")
    )
    # Rows from prior_totals have a null timestamp, so they sort first and seed each block's running totals.
    running_window = (
        Window.partitionBy("user_id", "block")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sign = F.col("sign")
    return (
        events.unionByName(prior_totals, allowMissingColumns=True)
        .select(
            "id",
            "user_id",
            "sign",
            *[agg.over(running_window).alias(name) for name, agg in aggs.items()],
        )
        .filter(sign.isNotNull())
        .groupBy(F.col("id").alias("message_id"), "user_id")
        .agg(
            F.sum(sign * F.col("posted")).alias("comments_7d"),
            F.sum(sign * F.col("hated")).alias("hate_7d"),
            F.max(F.when(sign == 1, F.col("last_hate.id"))).alias(
                "last_hate_record_id"
            ),
        )
    )
