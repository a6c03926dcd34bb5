"""Graph analytics on authors: raid groups, reply influence and community detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagpost.functions.instants import HOUR, period_number
from flagpost.functions.labels import is_service_hate, is_service_scored
from flagpost.operators.communities import bipartite_communities
from flagpost.operators.graph import connected_components, page_rank
from flagpost.operators.layout import lookup
from flagpost.operators.moderation import hate_rows, moderate
from flagpost.operators.scoring import Scorer
from flagpost.operators.threads import flatten
from flagpost.session import checkpoint_dataframe, written


def raid_groups(comments: DataFrame, min_raiders: int = 3) -> DataFrame:
    """Group raiders into connected components linked by shared raids, returning one row per raider.

    A raid is a video and UTC hour in which most scored comments are hate, from at least ``min_raiders`` authors.
    """
    raid_key = ["video_id", "hour"]
    valid_comments = comments.dropna(subset=["user_id", "video_id", "timestamp"])
    valid_comments = valid_comments.withColumn("hour", period_number("timestamp", HOUR))
    raider_id = F.when(is_service_hate(), F.col("user_id"))
    raids = (
        valid_comments.groupBy(*raid_key)
        .agg(
            (F.count_if(is_service_hate()) * 2 > F.count_if(is_service_scored())).alias(
                "hostile"
            ),
            F.count_distinct(raider_id).alias("raiders"),
            F.min(raider_id).alias("anchor"),
        )
        .filter(F.col("hostile") & (F.col("raiders") >= min_raiders))
    )
    # Linking each raider to one anchor per raid yields the same connected components as linking all pairs.
    participants = lookup(
        written(
            valid_comments.filter(is_service_hate())
            .select(*raid_key, "user_id")
            .distinct()
        ),
        raids,
        raid_key,
    )
    edges = written(
        participants.groupBy("user_id", "anchor").agg(F.count("*").alias("raids"))
    )
    components = connected_components(edges.select("user_id", "anchor").toDF("a", "b"))

    anchored_raids = F.when(F.col("user_id") == F.col("anchor"), F.col("raids"))
    raiders = written(
        edges.groupBy("user_id")
        .agg(F.sum("raids").alias("raids"), F.sum(anchored_raids).alias("anchored"))
        .join(components.withColumnRenamed("node", "user_id"), "user_id")
    )
    groups = raiders.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        F.count("*").alias("members"),
        F.sum("anchored").alias("group_raids"),
    )
    return lookup(raiders, groups, ["component"]).select(
        "user_id", "group_id", "members", "group_raids", "raids"
    )


def reply_influence(
    pages: DataFrame, scorer: Scorer, iterations: int = 20
) -> DataFrame:
    """Compute each author's PageRank in the reply graph, with counts of distinct ``repliers`` and ``hate`` comments."""
    comments = checkpoint_dataframe(
        moderate(flatten(pages), scorer).select(
            "user_id", "parent_user_id", "sentiment"
        )
    )
    reply_edges = comments.filter(F.col("user_id") != F.col("parent_user_id")).select(
        "user_id", "parent_user_id"
    )
    ranks = page_rank(reply_edges.distinct().toDF("source", "target"), iterations)
    hate_counts = hate_rows(comments).groupBy("user_id").agg(F.count("*").alias("hate"))
    return (
        ranks.toDF("user_id", "influence", "repliers")
        .join(hate_counts, "user_id", "left")
        .fillna(0, ["hate"])
    )


def communities(comments: DataFrame) -> DataFrame:
    """Cluster authors who comment on the same videos, returning one row per author with community hate metrics.

    ``community_id`` is the community's lowest ``user_id``. ``community_hate_rate`` covers scored comments only.
    """
    aggs = {
        "comments": F.count("*"),
        "scored": F.count_if(is_service_scored()),
        "hate": F.count_if(is_service_hate()),
    }
    edges = written(
        comments.dropna(subset=["user_id", "video_id"])
        .groupBy("user_id", "video_id")
        .agg(*[agg.alias(name) for name, agg in aggs.items()])
    )
    # Log-scale the weight so that repeat comments strengthen an edge but spamming a video adds little.
    weight = F.floor(100 * (1 + F.log("comments")))
    memberships = bipartite_communities(
        edges.select("user_id", "video_id", weight).toDF("member", "item", "weight")
    )
    authors = written(
        edges.groupBy("user_id")
        .agg(*[F.sum(name).alias(name) for name in aggs])
        .join(memberships.withColumnRenamed("member", "user_id"), "user_id")
    )
    community_stats = authors.groupBy("community").agg(
        F.min("user_id").alias("community_id"),
        F.count("*").alias("members"),
        F.sum("comments").alias("community_comments"),
        F.sum("hate").alias("community_hate"),
        F.try_divide(F.sum("hate"), F.sum("scored")).alias("community_hate_rate"),
    )
    return lookup(authors, community_stats, ["community"]).drop("community", "scored")
