"""Find likely false negatives: unflagged comments that closely resemble confirmed hate.

This is an exact set similarity join. Comments are deduplicated by word set, and pairs are pruned by prefix filtering:
with the rarest words first, sufficiently similar sets must share a prefix word, so only those are used as join keys
(Xiao et al., "Efficient similarity joins for near duplicate detection", WWW 2008). The vocabulary is small, so pairs
still far outnumber comments. They are evaluated in the task that generates them and never shuffled or materialized.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagpost.functions.labels import sentiment_label, is_service_hate
from flagpost.functions.ordering import first_by
from flagpost.functions.text import tokens
from flagpost.operators.cleaning import normalize
from flagpost.operators.feedback import with_verdicts
from flagpost.operators.layout import lookup, with_column_evaluated_once
from flagpost.session import written

_BUCKET = ["word", "band"]
_BITMAPS = ["low_bits", "high_bits"]

# Set sizes up to about this value get their own band. Larger sizes share bands, limiting a set to a few dozen bands.
_FINE_SIZES = 32


def _bitmap_columns() -> dict[str, Column]:
    """Build a 128-bit signature in which each word toggles one bit.

    The Hamming distance between two signatures is a lower bound on the size of the sets' symmetric difference.
    """
    mask_template = "if(pmod(shiftright(hash(word), 6), 2) = {}, shiftleft(1L, hash(word) & 63), 0L)"
    return {
        name: F.expr(
            f"aggregate(words, 0L, (bits, word) -> bits ^ {mask_template.format(index)})"
        )
        for index, name in enumerate(_BITMAPS)
    }


def _size_band(size: Column) -> Column:
    return F.floor(_FINE_SIZES * F.log1p(size / _FINE_SIZES))


def _explode_prefixes(word_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Explode each set into one row per prefix ``word`` and size ``band``.

    ``left`` counts the remaining words, including the current one. Candidates are indexed by their own size band, and
    examples by every band they can still match. Words are ordered by ascending frequency among candidates, so example
    prefixes hold the words most specific to hate.
    """
    postings = word_sets.select(
        "is_example", "first_id", "size", F.explode("words").alias("word")
    )
    word_aggs = F.count_if(~F.col("is_example")).alias("count"), F.bool_or(
        "is_example"
    ).alias("in_example")
    shared_words = (
        postings.groupBy("word")
        .agg(*word_aggs)
        .filter("count > 0 AND in_example")
        .drop("in_example")
    )
    size = F.col("size").cast("long")
    remaining = F.col("left").cast("long")
    min_size = F.ceil(size * threshold_pct / 100)
    max_size = (
        F.floor(remaining * (100 + threshold_pct) / threshold_pct) - size
        if threshold_pct
        else F.lit(2**31)
    )
    bands = F.when(
        F.col("is_example"), F.sequence(_size_band(min_size), _size_band(max_size))
    ).otherwise(F.array(_size_band(size)))
    return written(
        lookup(postings.drop("is_example"), shared_words, ["word"])
        .withColumn(
            "left",
            F.row_number().over(
                Window.partitionBy("first_id").orderBy(F.desc("count"), "word")
            ),
        )
        .filter(100 * remaining >= threshold_pct * size)
        .join(word_sets.select("first_id", "is_example", *_BITMAPS), "first_id")
        .select(
            "is_example",
            "first_id",
            "size",
            "left",
            *_BITMAPS,
            "word",
            F.explode(bands).alias("band"),
        )
    )


def _find_candidate_pairs(prefixes: DataFrame, threshold_pct: int) -> DataFrame:
    """Join candidates to examples within each bucket, keeping pairs that pass the positional and bitmap filters."""
    non_key_cols = [name for name in prefixes.columns if name not in _BUCKET]
    examples = prefixes.filter("is_example").withColumnsRenamed(
        {name: f"example_{name}" for name in non_key_cols}
    )
    hamming_distance = " + ".join(
        f"bit_count({name} ^ example_{name})" for name in _BITMAPS
    )
    return lookup(prefixes.filter("NOT is_example"), examples, _BUCKET).filter(
        f"{100 + threshold_pct} * least(left, example_left) >= {threshold_pct} * (size + example_size)"
        f" AND {100 + threshold_pct} * ({hamming_distance}) <= {100 - threshold_pct} * (size + example_size)"
    )


def _find_best_matches(word_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the ``words``, closest example and Jaccard ``similarity`` of each candidate set that has a match.

    A first join on narrow rows finds prefixes with a potential match. Only those are rejoined with full word arrays.
    """
    unpivot_expr = (
        "stack(2, first_id, left, example_first_id, example_left) AS (first_id, left)"
    )
    matched_prefixes = written(
        _find_candidate_pairs(
            _explode_prefixes(word_sets, threshold_pct), threshold_pct
        )
        .selectExpr(*_BUCKET, unpivot_expr)
        .distinct()
    )
    pairs = _find_candidate_pairs(
        written(matched_prefixes.join(word_sets, "first_id")), threshold_pct
    )
    best_matches = (
        with_column_evaluated_once(
            pairs, "common", F.size(F.array_intersect("words", "example_words"))
        )
        .withColumn("either", F.col("size") + F.col("example_size") - F.col("common"))
        .filter(100 * F.col("common") >= threshold_pct * F.col("either"))
        # Pre-aggregate with min, which is computed incrementally. Selecting the best row directly would sort all pairs.
        .groupBy("first_id", (F.col("common") / F.col("either")).alias("similarity"))
        .agg(F.min("example_first_id").alias("example_id"))
        .groupBy("first_id")
        .agg(
            first_by("example_id", -F.col("similarity")).alias("example_record_id"),
            F.max("similarity").alias("similarity"),
        )
    )
    return written(
        word_sets.select("first_id", "words")
        .join(written(best_matches), "first_id")
        .drop("first_id")
    )


def find_missed_hate(
    comments: DataFrame, reviews: DataFrame, threshold_pct: int = 70
) -> DataFrame:
    """Find unflagged comments with no verdict that are at least ``threshold_pct`` percent similar to confirmed hate.

    An example is a flagged comment whose latest verdict is hate. ``similarity`` is the Jaccard similarity of the
    normalized texts' word sets. Each result references its closest example, with ties broken by lowest id. Texts
    without words never match.
    """
    is_example = is_service_hate() & F.col("verdict")
    is_candidate = ~is_service_hate() & F.col("verdict").isNull()
    words = F.sort_array(F.array_distinct(tokens(F.col("preprocessed"))))
    tokenized = written(
        normalize(
            with_verdicts(comments, reviews).filter(is_example | is_candidate)
        ).select(
            "record_id", is_service_hate().alias("is_example"), words.alias("words")
        )
    ).filter(F.size("words") > 0)
    word_sets = tokenized.groupBy("is_example", "words").agg(
        F.min("record_id").alias("first_id")
    )
    word_sets = written(
        word_sets.withColumns({"size": F.size("words"), **_bitmap_columns()})
    )
    matched = written(
        lookup(
            tokenized.filter("NOT is_example"),
            _find_best_matches(word_sets, threshold_pct),
            ["words"],
        ).drop("words")
    )
    sentiment = sentiment_label(F.col("service_score")).alias("sentiment")
    return comments.join(matched, "record_id").select(
        "record_id", "video_id", "text", sentiment, "example_record_id", "similarity"
    )
