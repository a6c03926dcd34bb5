"""Clean comment text for scoring and measure the impact of cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagpost.functions.text import (
    CLEANING_STEPS,
    EMOJI,
    LETTER,
    clean_text,
    count_characters,
    count_html_tags,
)
from flagpost.operators.layout import with_column_evaluated_once
from flagpost.session import built_once


@built_once
def _cleaned_text(drop_html: bool) -> Column:
    return clean_text(F.col("text"), drop_html)


def normalize(comments: DataFrame, drop_html: bool = False) -> DataFrame:
    """Add the cleaned ``text`` as ``preprocessed``. No rows are dropped, and nulls are preserved."""
    return with_column_evaluated_once(
        comments, "preprocessed", _cleaned_text(drop_html)
    )


def compare_html_removal(comments: DataFrame) -> DataFrame:
    """Clean with HTML removal enabled, adding ``tags_removed`` and whether the result ``differs`` from default cleaning."""
    differs = F.when(
        F.col("tags_removed") > 0, F.col("preprocessed") != _cleaned_text(False)
    ).otherwise(False)
    return (
        normalize(comments, drop_html=True)
        .withColumn(
            "tags_removed", F.coalesce(count_html_tags(F.col("text")), F.lit(0))
        )
        .withColumn("differs", differs)
    )


def step_impact(comments: DataFrame) -> DataFrame:
    """Return the number of rows changed and characters remaining after each successive cleaning step."""
    stages = comments.filter(F.col("text").isNotNull()).select(
        F.col("text").alias("after_0")
    )
    summaries = []
    for step_no, step in enumerate(CLEANING_STEPS, start=1):
        before = F.col(f"after_{step_no - 1}")
        after = F.col(f"after_{step_no}")
        stages = stages.withColumn(f"after_{step_no}", step(before))
        summaries.append(
            F.struct(
                F.lit(step_no).alias("step_no"),
                F.lit(step.__name__).alias("step"),
                F.count_if(before != after).alias("rows_changed"),
                F.coalesce(F.sum(F.length(after)), F.lit(0)).alias("chars_after"),
            )
        )
    return stages.agg(F.array(*summaries).alias("steps")).select(F.inline("steps"))


def find_overcleaned_comments(comments: DataFrame) -> DataFrame:
    """Return comments that lose more than half of their letters during cleaning, leaving little text to score."""
    text = F.col("text")
    cleaned = F.col("preprocessed")
    return (
        normalize(comments)
        .select(
            "record_id",
            "video_id",
            count_characters(text, LETTER).alias("letters_before"),
            count_characters(cleaned, LETTER).alias("letters_after"),
            count_characters(text, f"[{LETTER}&&{EMOJI}]").alias("high_letters"),
            (cleaned == "").alias("emptied"),
        )
        .filter(F.col("letters_after") * 2 < F.col("letters_before"))
    )
