"""Plans for model training and inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagpost.functions.labels import is_service_scored
from flagpost.jobs.outputs import Outputs
from flagpost.learning import calibration, risk, topics
from flagpost.learning.training import train_classifier, train_service_imitation
from flagpost.operators.feedback import with_verdicts
from flagpost.operators.moderation import label
from flagpost.schemas import LONG, build_schema
from flagpost.session import scratch_folder
from flagpost.sources.tables import DataFolder
from flagpost.streaming.moderation import moderate_with_classifier
from flagpost.streaming.runner import TO_COMPLETION


def train_hate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier on moderator verdicts, then predict each stored comment's hate probability."""
    data = DataFolder(spark, data_dir)
    output_dir = scratch_folder(spark, "classifier")
    reviews = data.table("moderator_reviews")
    training_result = train_classifier(
        data.spread_table("video_comments"), reviews, output_dir
    )
    scored = training_result.scorer.with_probability(training_result.comments)
    return with_verdicts(scored, reviews).select(
        "record_id", "verdict", "held_out", "p_hate"
    )


def stream_with_learned_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, use it to moderate the comment topic, and return both result tables."""
    data = DataFolder(spark, data_dir)
    root = scratch_folder(spark, "learned-moderation")
    train_classifier(
        data.spread_table("video_comments"),
        data.table("moderator_reviews"),
        f"{root}/classifier",
    )
    outputs = Outputs(spark, f"{root}/moderated", carry=build_schema(message_id=LONG))
    model_path = f"{root}/classifier/model"
    moderate_with_classifier(
        spark, data.path("comment_messages"), outputs, model_path, mode=TO_COMPLETION
    )
    return outputs.tables.read().select(
        "message_id", "text", "score", "sentiment", "table_name"
    )


def learn_service_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a surrogate model of the external service, then score and label every stored comment."""
    comments = DataFolder(spark, data_dir).spread_table("video_comments")
    training_result = train_service_imitation(
        comments, scratch_folder(spark, "imitation")
    )
    return label(training_result.scorer(training_result.comments)).select(
        "record_id",
        is_service_scored().alias("scored"),
        "held_out",
        F.col("score").alias("predicted"),
        "sentiment",
    )


def calibrate_service_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of a moderator hate verdict for each service score."""
    data = DataFolder(spark, data_dir)
    return calibration.hate_probabilities(
        data.table("video_comments"), data.table("moderator_reviews")
    )


def learn_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit term weights to the service's scores and left join each term's lexicon valence."""
    data = DataFolder(spark, data_dir)
    weights = calibration.term_weights(data.spread_table("video_comments"))
    return weights.join(data.table("sentiment_lexicon"), "term", "left").select(
        "term", "comments", "valence", "weight"
    )


def predict_author_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each author's risk of posting hate in the next two weeks."""
    return risk.author_risk(DataFolder(spark, data_dir).table("video_comments"))


def hate_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a topic to each hate comment."""
    return topics.hate_topics(
        DataFolder(spark, data_dir).spread_table("video_comments")
    )
