"""Cleaning, scoring, labelling and routing transforms shared by batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flagpost.functions.labels import (
    HATE,
    HATE_THRESHOLD,
    result_table,
    sentiment_label,
)
from flagpost.operators.cleaning import normalize
from flagpost.operators.messages import written_at
from flagpost.operators.scoring import Scorer
from flagpost.schemas import RESULT, STRING, build_schema
from flagpost.session import built_once


@built_once
def _label_columns(threshold: float) -> dict[str, Column]:
    score = F.col("score")
    return {
        "score": F.coalesce(score, F.lit(float("nan"))),
        "sentiment": sentiment_label(score, threshold),
    }


def label(scored: DataFrame, threshold: float = HATE_THRESHOLD) -> DataFrame:
    """Add ``sentiment``. A row without a score is labelled ``NA`` and its score becomes NaN."""
    return scored.withColumns(_label_columns(threshold))


def drop_intermediate_columns(labelled: DataFrame) -> DataFrame:
    """Drop the preprocessed text so that outputs contain only the original text."""
    return labelled.drop("preprocessed")


def moderate(
    comments: DataFrame, scorer: Scorer, threshold: float = HATE_THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``sentiment`` to every row based on its ``text``."""
    return drop_intermediate_columns(label(scorer(normalize(comments)), threshold))


def hate_rows(results: DataFrame) -> DataFrame:
    """Return the rows labelled exactly ``hate``."""
    return results.filter(F.col("sentiment") == HATE)


def normal_rows(results: DataFrame) -> DataFrame:
    """Return the rows not labelled ``hate``, including unscored rows."""
    return results.filter(~F.col("sentiment").eqNullSafe(HATE))


def conform_to_result_schema(
    results: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``extra_cols`` followed by the eight result columns. Invalid timestamps become null."""
    if results.schema["timestamp"].dataType == STRING:
        results = results.withColumn("timestamp", written_at())
    return results.to(
        build_schema(StructType([results.schema[name] for name in extra_cols]), RESULT)
    )


def route(results: DataFrame) -> DataFrame:
    """Add each row's destination ``table_name``."""
    return results.withColumn("table_name", result_table(F.col("sentiment")))
