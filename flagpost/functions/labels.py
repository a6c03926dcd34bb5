"""Map sentiment scores to labels, and labels to result tables."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores range from -1 (hostile) to 1. A score at or below the threshold is labelled hate.
HATE_THRESHOLD = -0.6

HATE = "hate"
NORMAL = "normal"
UNSCORED = "NA"

HATE_TABLE = "hate_comments"
NORMAL_TABLE = "normal_comments"


def is_scored(score: Column) -> Column:
    """Check whether scoring succeeded. Null and NaN both indicate a failure."""
    return score.isNotNull() & ~F.isnan(score)


def is_hate(score: Column, threshold: float = HATE_THRESHOLD) -> Column:
    """Check whether ``score <= threshold``. Return false for null and for NaN, which sorts above all numbers."""
    return score.isNotNull() & (score <= threshold)


def sentiment_label(score: Column, threshold: float = HATE_THRESHOLD) -> Column:
    """Label a score as ``hate`` or ``normal``, or ``NA`` if it is missing."""
    return (
        F.when(is_hate(score, threshold), HATE)
        .when(is_scored(score), NORMAL)
        .otherwise(UNSCORED)
    )


def result_table(sentiment: Column) -> Column:
    """Return a label's target table. Everything but ``hate`` goes to the normal table, including ``NA`` and null."""
    return F.when(sentiment == HATE, HATE_TABLE).otherwise(NORMAL_TABLE)


def is_service_scored() -> Column:
    """Check whether the external service scored a stored comment."""
    return is_scored(F.col("service_score"))


def is_service_hate() -> Column:
    """Check whether the external service's score marks a stored comment as hate. Reports use this definition."""
    return is_hate(F.col("service_score"))
