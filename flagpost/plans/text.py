"""Plans that clean and score stored comments, or apply a single cleaning step to the raw text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagpost.functions import text
from flagpost.jobs.moderate import score_through_cache
from flagpost.operators import cleaning
from flagpost.operators.clients import word_list_client
from flagpost.operators.moderation import moderate
from flagpost.operators.scoring import ClientScorer, LexiconScorer, ScoreCache
from flagpost.operators.threads import THREAD_KEY, flatten
from flagpost.session import scratch_folder
from flagpost.sources.tables import DataFolder


def _comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).spread_table("video_comments")


def _lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).table("sentiment_lexicon")


def normalize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each comment's text for scoring."""
    return cleaning.normalize(_comments(spark, data_dir)).select(
        "record_id", "preprocessed"
    )


def normalize_without_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each comment with HTML removal enabled and flag results that differ from the default."""
    comparison = cleaning.compare_html_removal(_comments(spark, data_dir))
    return comparison.select("record_id", "preprocessed", "tags_removed", "differs")


def cleaning_step_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments changed and characters remaining at each cleaning step."""
    return cleaning.step_impact(_comments(spark, data_dir))


def cleaning_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comments that lose most of their letters during cleaning."""
    return cleaning.find_overcleaned_comments(_comments(spark, data_dir))


def score_with_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's lexicon score, token count, match count and valence sum."""
    scored = LexiconScorer(_lexicon(spark, data_dir)).tally(
        cleaning.normalize(_comments(spark, data_dir))
    )
    return scored.select("record_id", "tokens", "hits", "valence_sum", "score")


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each comment in the fetched thread pages. Null text gets a null score."""
    normalized = cleaning.normalize(
        flatten(DataFolder(spark, data_dir).spread_table("thread_pages"))
    )
    return LexiconScorer(_lexicon(spark, data_dir))(normalized).select(
        *THREAD_KEY, "reply_pos", "score"
    )


def score_with_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with a client that rejects long texts and some Unicode scripts, keeping rejected comments as ``NA``."""
    scorer = ClientScorer(word_list_client(_lexicon(spark, data_dir)))
    comments = _comments(spark, data_dir).filter(F.col("text").isNotNull())
    return moderate(comments, scorer).select("record_id", "score", "sentiment")


def score_distinct_texts_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct cleaned text once and return per-comment scores with duplicate and cache usage details."""
    cache = ScoreCache(
        LexiconScorer(_lexicon(spark, data_dir)), scratch_folder(spark, "scores")
    )
    return score_through_cache(_comments(spark, data_dir), cache)


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each comment's raw text into one row per word, with its position."""
    words = F.posexplode(text.tokenize_text(F.col("text"))).alias("pos", "word")
    return _comments(spark, data_dir).select("record_id", words)


def _apply_cleaning_step(
    step: Callable[[Column], Column], spark: SparkSession, data_dir: str
) -> DataFrame:
    return _comments(spark, data_dir).select(
        "record_id", step(F.col("text")).alias("text")
    )


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from each comment."""
    return _apply_cleaning_step(text.trim_text, spark, data_dir)


def remove_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line feeds from each comment."""
    return _apply_cleaning_step(text.remove_newlines, spark, data_dir)


def remove_backslashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove backslashes from each comment."""
    return _apply_cleaning_step(text.remove_backslashes, spark, data_dir)


def remove_hash_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove hash marks from each comment."""
    return _apply_cleaning_step(text.remove_hash_marks, spark, data_dir)


def split_ampersands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ampersands with spaces in each comment."""
    return _apply_cleaning_step(text.split_ampersands, spark, data_dir)


def collapse_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse whitespace to a single space between words in each comment."""
    return _apply_cleaning_step(text.collapse_whitespace, spark, data_dir)


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML tags from each comment."""
    return _apply_cleaning_step(text.strip_html, spark, data_dir)


def remove_mentions_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove mentions and URLs from each comment."""
    return _apply_cleaning_step(text.remove_mentions_urls, spark, data_dir)


def remove_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the punctuation characters ``-+.^:,!`` from each comment."""
    return _apply_cleaning_step(text.remove_punctuation, spark, data_dir)


def remove_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove digit-only words from each comment."""
    return _apply_cleaning_step(text.remove_numbers, spark, data_dir)


def remove_emoji(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove emoji and all code points at or above U+24C2 from each comment."""
    return _apply_cleaning_step(text.remove_emoji, spark, data_dir)


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each comment to lowercase."""
    return _apply_cleaning_step(text.lowercase_text, spark, data_dir)


def expand_short_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand contractions and abbreviations in each comment."""
    return _apply_cleaning_step(text.expand_short_forms, spark, data_dir)
