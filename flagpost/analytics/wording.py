"""Text analytics for hate comments: term odds ratios, obfuscated terms, mention targets and duplicate messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagpost.functions.instants import utc_day
from flagpost.functions.labels import is_service_hate, is_service_scored
from flagpost.functions.ordering import first_by
from flagpost.functions.text import (
    LETTER,
    clean_text,
    mentioned_handles,
    skeleton,
    tokenize_text,
    tokens,
    words,
)
from flagpost.operators.cleaning import normalize
from flagpost.operators.layout import lookup
from flagpost.session import written


def term_odds_ratios(comments: DataFrame, min_hate_rows: int = 5) -> DataFrame:
    """Compute the smoothed odds ratio of each term appearing in a hate comment versus a normal comment."""
    scored = comments.filter(is_service_scored() & F.col("text").isNotNull())
    counts = [
        F.count_if(is_service_hate()).alias("hate_rows"),
        F.count_if(~is_service_hate()).alias("normal_rows"),
    ]
    totals = scored.agg(*counts).first()
    odds = {
        name: (F.col(name) + 0.5) / (totals[name] - F.col(name) + 0.5)
        for name in ("hate_rows", "normal_rows")
    }
    return (
        normalize(scored)
        .withColumn("term", F.explode(F.array_distinct(words(F.col("preprocessed")))))
        .groupBy("term")
        .agg(*counts)
        .filter(F.col("hate_rows") >= min_hate_rows)
        .withColumn("odds_ratio", odds["hate_rows"] / odds["normal_rows"])
    )


def mention_targets(comments: DataFrame) -> DataFrame:
    """Return the handles mentioned in hate comments, with distinct attacker and video counts."""
    return (
        comments.filter(is_service_scored() & F.col("text").contains("@"))
        .withColumn("handle", F.explode(mentioned_handles(F.col("text"))))
        .groupBy("handle")
        .agg(
            F.count("*").alias("scored"),
            F.count_if(is_service_hate()).alias("hate"),
            (F.count_if(is_service_hate()) / F.count("*")).alias("hate_rate"),
            F.count_distinct(F.when(is_service_hate(), F.col("user_id"))).alias(
                "attackers"
            ),
            F.count_distinct(F.when(is_service_hate(), F.col("video_id"))).alias(
                "videos"
            ),
        )
        .filter(F.col("hate") > 0)
    )


def find_copy_paste_messages(
    comments: DataFrame, min_authors: int = 3, min_length: int = 20
) -> DataFrame:
    """Find hate messages posted by multiple authors on the same UTC day. Skip short texts, which match by chance."""
    return (
        normalize(
            comments.filter(is_service_hate()).dropna(
                subset=["text", "user_id", "timestamp"]
            )
        )
        .filter(F.length("preprocessed") >= min_length)
        .groupBy(
            utc_day("timestamp").alias("day"), F.col("preprocessed").alias("message")
        )
        .agg(
            F.count("*").alias("comments"),
            F.count_distinct("user_id").alias("authors"),
            F.count_distinct("video_id").alias("videos"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            first_by("user_id", "timestamp", "record_id").alias("first_user_id"),
        )
        .filter(F.col("authors") >= min_authors)
    )


def find_obfuscated_terms(
    comments: DataFrame, lexicon: DataFrame, max_valence: int = -2
) -> DataFrame:
    """Find and count obfuscated spellings of hostile terms that evade the lexicon, such as ``id1ot`` or ``scummm``.

    A spelling is a lowercased word from the raw text with surrounding punctuation stripped. It matches if it has the
    same skeleton (canonical form) as a hostile term, is at least as long, and yields no token found in the lexicon.
    """

    def trim(word: Column) -> Column:
        return F.regexp_extract(word, rf"[{LETTER}0-9$](?:.*[{LETTER}0-9$])?", 0)

    spellings = written(
        comments.withColumn(
            "spelling",
            F.explode(
                F.array_distinct(F.transform(tokenize_text(F.lower("text")), trim))
            ),
        )
        .groupBy("spelling")
        .agg(
            F.count("*").alias("comments"), F.count_if(is_service_hate()).alias("hate")
        )
        .withColumn("skeleton", skeleton(F.col("spelling")))
    )
    hostile_terms = (
        lexicon.filter(
            (F.col("valence") <= max_valence) & F.col("term").rlike(r"\A\p{Ll}+\z")
        )
        .groupBy(skeleton(F.col("term")).alias("skeleton"))
        .agg(F.min(F.struct("valence", "term")).alias("worst"))
        .select("skeleton", "worst.term", "worst.valence")
    )
    candidates = lookup(spellings, hostile_terms, ["skeleton"]).filter(
        F.length("spelling") >= F.length("term")
    )
    tokenized = candidates.withColumn(
        "token", F.explode_outer(tokens(clean_text(F.col("spelling"))))
    )
    return (
        lookup(
            tokenized,
            lexicon.select(F.col("term").alias("token"), F.lit(1).alias("known")),
            ["token"],
            "left",
        )
        .groupBy("spelling", "term", "valence", "comments", "hate")
        .agg(F.count("known").alias("known"))
        .filter(F.col("known") == 0)
        .drop("known")
    )
