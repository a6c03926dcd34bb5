"""Pluggable scorers that compute a sentiment score from preprocessed text.

A scorer takes a DataFrame with a ``preprocessed`` text column and adds a double ``score`` from -1 to 1. It preserves
all rows and columns, and returns null where the text is null or scoring failed. A scorer that is deterministic and
free to call sets ``repeatable = True``; jobs materialise the output of any other scorer before using it.
"""

import json
import logging
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagpost.functions.labels import is_scored
from flagpost.functions.text import tokens
from flagpost.operators.layout import (
    lookup,
    prefilter_by_keys,
    estimate_scan_bytes,
    repartition_if_small,
    with_column_evaluated_once,
)
from flagpost.schemas import DOUBLE, STRING, build_schema
from flagpost.session import built_once, checkpoint_dataframe, written
from flagpost.sources.store import AppendTable

Scorer = Callable[[DataFrame], DataFrame]
Client = Callable[[str], float | None]

# Lexicons with at most this many terms are inlined in the query plan; larger ones are joined.
MAX_INLINE_TERMS = 50_000

# A valence sum v scores v / sqrt(v * v + SCORE_DAMPING), as in Hutto and Gilbert, "VADER" (ICWSM 2014).
SCORE_DAMPING = 15


class ServiceError(Exception):
    """Raised when a service call returns no score. ``code`` identifies the cause."""

    def __init__(self, code: str):
        super().__init__(code)
        self.code = code


def is_repeatable(scorer: Scorer) -> bool:
    """Return whether the scorer is deterministic and free to rerun."""
    return getattr(scorer, "repeatable", False)


@built_once
def _token_valences(buckets: str, size: int) -> Column:
    lexicon = F.from_json(F.lit(buckets), "array<map<string, int>>")
    return F.transform(
        tokens(F.col("preprocessed")),
        lambda token: lexicon[F.pmod(F.hash(token), F.lit(size))][token],
    )


class LexiconScorer:
    """Scores text by looking up its tokens in a lexicon of unique ``term`` and integer ``valence``.

    A lexicon of up to ``max_inline_terms`` terms is inlined as a literal, so scoring is stateless and needs no shuffle.
    """

    repeatable = True

    def __init__(self, lexicon: DataFrame, max_inline_terms: int = MAX_INLINE_TERMS):
        self._lexicon = lexicon.select("term", "valence")
        entries = self._lexicon.withColumn("hash", F.hash("term")).take(
            max_inline_terms + 1
        )
        self._buckets = None
        if len(entries) <= max_inline_terms:
            # Spark map lookups are linear scans, so bucket the terms by hash into many small maps.
            self._buckets = [{} for _ in range(len(entries) + 1)]
            for term, valence, term_hash in entries:
                self._buckets[term_hash % len(self._buckets)][term] = valence

    def __call__(self, comments: DataFrame) -> DataFrame:
        return self.tally(comments).drop("tokens", "hits", "valence_sum")

    def tally(self, comments: DataFrame) -> DataFrame:
        """Add ``score`` and its underlying statistics: ``tokens``, ``hits`` and ``valence_sum``."""
        with_stats = (
            self._tally_by_join(comments)
            if self._buckets is None
            else self._tally_inline(comments)
        )
        score = F.expr(
            f"valence_sum / sqrt(valence_sum * valence_sum + {SCORE_DAMPING})"
        )
        return with_column_evaluated_once(with_stats, "score", score)

    def _tally_inline(self, comments: DataFrame) -> DataFrame:
        valences = _token_valences(json.dumps(self._buckets), len(self._buckets))
        stats = {
            "tokens": F.expr("array_size(_valences)"),
            "hits": F.expr("array_size(array_compact(_valences))"),
            "valence_sum": F.expr(
                "aggregate(_valences, 0L, (total, valence) -> total + coalesce(valence, 0))"
            ),
        }
        return (
            with_column_evaluated_once(comments, "_valences", valences)
            .withColumns(stats)
            .drop("_valences")
        )

    def _tally_by_join(self, comments: DataFrame) -> DataFrame:
        if comments.isStreaming:
            raise ValueError(
                "a word list this long has to be joined: score each micro-batch instead of the stream"
            )
        comments = checkpoint_dataframe(comments)
        texts = comments.select("preprocessed").distinct()
        terms = texts.withColumn("term", F.explode_outer(tokens(F.col("preprocessed"))))
        stats = (
            lookup(terms, self._lexicon, ["term"], "left")
            .groupBy("preprocessed")
            .agg(
                F.count("term").cast("int").alias("tokens"),
                F.count("valence").cast("int").alias("hits"),
                F.coalesce(F.sum("valence"), F.lit(0)).alias("valence_sum"),
            )
        )
        return lookup(comments, stats, ["preprocessed"], "left").select(
            *comments.columns, *stats.columns[1:]
        )


class ClientScorer:
    """Scores text with a user-supplied client, making one call per text.

    ``connect`` runs once per task and returns the client, a function from text to score. An error in ``connect``
    fails the job. A failed call leaves only that row unscored and is not retried: the added ``error_code`` column
    holds the error's ``code``, falling back to its type name, and each task logs its failure counts. With
    ``concurrency`` above 1, each task keeps that many calls in flight and the client must be thread-safe.
    """

    def __init__(self, connect: Callable[[], Client], concurrency: int = 1):
        self.connect = connect
        self.concurrency = concurrency

    def __call__(self, comments: DataFrame) -> DataFrame:
        connect = self.connect
        concurrency = self.concurrency

        def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            client, failures = connect(), Counter()

            def try_score(text: str | None) -> tuple[float | None, str | None]:
                try:
                    return None if text is None else float(client(text)), None
                except Exception as error:
                    return None, str(
                        getattr(error, "code", None) or type(error).__name__
                    )

            with ThreadPoolExecutor(concurrency) as pool:
                map_fn = pool.map if concurrency > 1 else map
                for texts in batches:
                    results = list(map_fn(try_score, texts.to_pylist()))
                    failures.update(code for _, code in results if code)
                    yield pa.array(
                        results,
                        pa.struct({"score": pa.float64(), "error_code": pa.string()}),
                    )
            if failures:
                logging.getLogger(__name__).warning(
                    "Failed calls in this task, by code: %s", dict(failures)
                )

        # Catalyst may evaluate a deterministic UDF twice, which would duplicate a paid call.
        score_udf = F.arrow_udf(
            score_texts, build_schema(score=DOUBLE, error_code=STRING)
        ).asNondeterministic()
        result_cols = {name: F.col("_call")[name] for name in ("score", "error_code")}
        return (
            comments.withColumn("_call", score_udf("preprocessed"))
            .withColumns(result_cols)
            .drop("_call")
        )


class ScoreCache:
    """Persistent score cache keyed by preprocessed text, so that a paid ``scorer`` scores each text only once.

    Failures are not cached, so those texts are retried on the next run.
    """

    SCHEMA = build_schema(preprocessed=STRING, score=DOUBLE)

    def __init__(self, scorer: Scorer, path: str):
        self.scorer = scorer
        self.path = path

    def __call__(self, comments: DataFrame) -> DataFrame:
        comments = checkpoint_dataframe(comments)
        return lookup(comments, self.extend(comments), ["preprocessed"], "left").select(
            *comments.columns, "score"
        )

    def extend(self, comments: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Score and store uncached texts, and return at least the cache entries for ``comments``.

        ``agg_exprs`` are aggregated per text and passed through the scorer, which saves the caller a join on text.
        When they are given, the result has one row per text in ``comments``, with a null score if scoring failed.
        """
        table = AppendTable(comments.sparkSession, self.path, self.SCHEMA)
        cached_scores = prefilter_by_keys(table.read(), comments, "preprocessed")
        batch_id = table.next_batch()
        has_score = is_scored(F.col("score"))
        if not agg_exprs:
            uncached = (
                comments.select("preprocessed")
                .dropna()
                .distinct()
                .join(cached_scores, "preprocessed", "anti")
            )
            table.write(
                self.scorer(repartition_if_small(uncached)).filter(has_score), batch_id
            )
            return cached_scores.union(table.read(batch_id))

        aggregated = (
            comments.dropna(subset="preprocessed")
            .groupBy("preprocessed")
            .agg(*agg_exprs)
        )
        texts = written(aggregated.join(cached_scores, "preprocessed", "left"))
        uncached = repartition_if_small(
            texts.filter(F.isnull("score")).drop("score"), estimate_scan_bytes(texts)
        )
        scored = checkpoint_dataframe(self.scorer(uncached).select(*texts.columns))
        table.write(scored.filter(has_score), batch_id)
        return texts.filter(F.isnotnull("score")).union(
            scored.withColumn("score", F.when(has_score, F.col("score")))
        )
