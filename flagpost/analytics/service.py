"""Monitoring for the external sentiment service: missing and duplicate calls, outages and score drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagpost.functions.instants import HOUR, period_number, period_start, utc_week
from flagpost.functions.labels import (
    HATE_THRESHOLD,
    is_hate,
    is_scored,
    sentiment_label,
    is_service_scored,
)
from flagpost.functions.ordering import first_by
from flagpost.operators.feedback import call_score
from flagpost.operators.layout import lookup
from flagpost.operators.messages import filter_valid_messages, parse_comments
from flagpost.operators.moderation import moderate
from flagpost.operators.scoring import Scorer
from flagpost.session import written

# Upper bounds of all score bands except the last. The first band is hate.
BAND_LIMITS = (HATE_THRESHOLD, -0.2, 0.2, 0.6)


def reconcile(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """Reconcile messages with service calls, returning a ``finding`` for each violation of exactly-once scoring.

    - ``orphan``: a call has no matching valid message.
    - ``never_called``: a valid message has no calls.
    - ``never_scored``: every call failed.
    - ``conflict``: scores fall on both sides of the threshold.
    - ``scored_twice``: multiple scores fall on the same side of the threshold.
    """
    deliveries = filter_valid_messages(parse_comments(messages)).select("message_id")
    attempts = calls.select("message_id", "call_id", call_score().alias("score"))
    n_deliveries = F.count_if(F.col("call_id").isNull())
    n_calls = F.count("call_id")
    n_scores = F.count("score")
    finding = (
        F.when(n_deliveries == 0, "orphan")
        .when(n_calls == 0, "never_called")
        .when(n_scores == 0, "never_scored")
        .when(is_hate(F.min("score")) & ~is_hate(F.max("score")), "conflict")
        .when(n_scores > 1, "scored_twice")
    )
    return (
        deliveries.unionByName(attempts, allowMissingColumns=True)
        .groupBy("message_id")
        .agg(
            finding.alias("finding"),
            n_deliveries.alias("deliveries"),
            n_calls.alias("calls"),
            n_scores.alias("good_calls"),
        )
        .dropna(subset="finding")
    )


def detect_outages(calls: DataFrame) -> DataFrame:
    """Find runs of consecutive UTC hours in which more than half of the calls returned no score."""
    call_outcomes = calls.select(
        period_number("called_at", HOUR).alias("hour"),
        "message_id",
        "error_code",
        call_score().isNull().alias("lost"),
    )
    # Gaps and islands: hour minus row number is constant across consecutive hours.
    # The unpartitioned window holds at most 8,784 rows per year of logs.
    outage_hours = written(
        call_outcomes.groupBy("hour")
        .agg(F.count("*").alias("calls"), F.count_if("lost").alias("failed"))
        .filter(F.col("failed") * 2 > F.col("calls"))
        .withColumn(
            "outage", F.col("hour") - F.row_number().over(Window.orderBy("hour"))
        )
    )
    outages = outage_hours.groupBy("outage").agg(
        period_start(F.min("hour"), HOUR).alias("outage_start"),
        period_start(F.max("hour") + 1, HOUR).alias("outage_end"),
        F.sum("calls").alias("calls"),
        F.sum("failed").alias("failed"),
    )
    failures = written(
        lookup(
            call_outcomes.filter("lost"),
            outage_hours.select("hour", "outage"),
            ["hour"],
        )
    )
    affected_counts = failures.groupBy("outage").agg(
        F.count_distinct("message_id").alias("messages_hit")
    )
    top_errors = (
        failures.dropna(subset="error_code")
        .groupBy("outage", "error_code")
        .count()
        .groupBy("outage")
        .agg(first_by("error_code", -F.col("count"), "error_code").alias("top_error"))
    )
    return (
        outages.join(affected_counts, "outage")
        .join(top_errors, "outage", "left")
        .drop("outage")
    )


def weekly_drift(comments: DataFrame) -> DataFrame:
    """Compute each score band's smoothed share and week-over-week drift per UTC arrival week.

    A week's ``drift`` values sum to its population stability index (PSI) against the previous week.
    """
    bands = range(len(BAND_LIMITS) + 1)
    band = sum((F.col("service_score") > limit).cast("int") for limit in BAND_LIMITS)
    counts = [F.count_if(band == index) for index in bands]
    shares = [(count + 0.5) / (F.count("*") + 0.5 * len(bands)) for count in counts]
    weekly_shares = (
        comments.filter(is_service_scored())
        .groupBy(utc_week("received_at").alias("week_start"))
        .agg(F.array(*counts).alias("counts"), F.array(*shares).alias("shares"))
        .select(
            "week_start", F.posexplode("counts").alias("band", "comments"), "shares"
        )
        .select(
            "week_start",
            "band",
            "comments",
            F.get("shares", F.col("band")).alias("share"),
        )
    )
    prior_week_window = (
        Window.partitionBy("band")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    share = F.col("share")
    prior_share = F.max("share").over(prior_week_window)
    return weekly_shares.withColumn(
        "drift", (share - prior_share) * F.log(share / prior_share)
    )


def agreement(comments: DataFrame, scorer: Scorer) -> DataFrame:
    """Cross-tabulate service labels against ``scorer`` labels, with the mean absolute score difference per cell."""
    score_diff = F.abs(F.col("service_score") - F.col("score"))
    crosstab = (
        moderate(comments, scorer)
        .groupBy(
            sentiment_label(F.col("service_score")).alias("service_label"),
            F.col("sentiment").alias("label"),
        )
        .agg(
            F.count("*").alias("comments"),
            F.avg(F.when(is_scored(score_diff), score_diff)).alias("mean_gap"),
        )
    )
    # With three labels on each side, collect_list holds at most nine cells.
    return (
        crosstab.agg(
            F.collect_list(F.struct(*crosstab.columns)).alias("cells"),
            F.sum("comments").alias("total"),
        )
        .select(F.inline("cells"), "total")
        .select(
            "service_label",
            "label",
            "comments",
            (F.col("comments") / F.col("total")).alias("share"),
            "mean_gap",
        )
    )
