"""Jobs that train a text model on older comments, save it to ``<output>/model`` and evaluate it on a holdout set."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagpost.analytics.review import confusion_matrix_aggs
from flagpost.functions.labels import is_hate, is_service_scored
from flagpost.learning.fitting import holdout_cutoff
from flagpost.learning.text_models import HateClassifier, ScoreRegressor
from flagpost.operators.cleaning import normalize
from flagpost.operators.feedback import with_verdicts
from flagpost.session import checkpoint_dataframe


@dataclass(frozen=True)
class TrainingResult:
    """The result of a training job.

    Attributes:
        scorer: the saved model.
        comments: the comments with non-null text, with ``record_id``, ``preprocessed`` and ``held_out``.
        report: evaluation metrics on the holdout set, as written to ``<output>/report``.
    """

    scorer: HateClassifier | ScoreRegressor
    comments: DataFrame
    report: dict[str, float | None]


def _prepare_comments(comments: DataFrame) -> DataFrame:
    return comments.withColumn(
        "held_out", F.col("received_at") >= holdout_cutoff(comments)
    ).filter(F.col("text").isNotNull())


def _clean_comments(comments: DataFrame, *extra_columns: str) -> DataFrame:
    return normalize(comments).select(
        "record_id", "preprocessed", "held_out", *extra_columns
    )


def _report_metrics(
    scored: DataFrame, metrics: list[Column], output: str
) -> dict[str, float | None]:
    summary = checkpoint_dataframe(scored.agg(*metrics))
    summary.write.json(f"{output}/report", ignoreNullFields=False)
    return summary.first().asDict()


def train_classifier(
    comments: DataFrame, reviews: DataFrame, output: str
) -> TrainingResult:
    """Train a text classifier on moderators' verdicts, and report precision and recall at the default threshold."""
    comments = _prepare_comments(comments)
    reviewed = checkpoint_dataframe(
        _clean_comments(with_verdicts(comments, reviews, "inner"), "verdict")
    )
    examples = reviewed.filter(~F.col("held_out")).withColumnRenamed("verdict", "label")
    model = HateClassifier.train(examples, f"{output}/model")
    metrics = confusion_matrix_aggs(is_hate(F.col("score")), F.col("verdict"))
    return TrainingResult(
        model,
        _clean_comments(comments),
        _report_metrics(model(reviewed.filter("held_out")), metrics, output),
    )


def train_service_imitation(comments: DataFrame, output: str) -> TrainingResult:
    """Train a text regressor on the external service's scores. The returned comments include ``service_score``."""
    cleaned = checkpoint_dataframe(
        _clean_comments(_prepare_comments(comments), "service_score")
    )
    scored = cleaned.filter(is_service_scored())
    examples = scored.filter(~F.col("held_out")).withColumnRenamed(
        "service_score", "label"
    )
    model = ScoreRegressor.train(examples, f"{output}/model")
    absolute_error = F.abs(F.col("score") - F.col("service_score"))
    metrics = [
        F.count("*").alias("comments"),
        F.avg(absolute_error).alias("mean_absolute_error"),
    ]
    return TrainingResult(
        model,
        cleaned,
        _report_metrics(model(scored.filter("held_out")), metrics, output),
    )
