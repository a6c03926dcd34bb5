"""Rule-based quality filtering, as a cascade that stops at a document's first failed rule.

Each rule is timed on a sample. The rules then run in descending order of rejections per second, each on the documents
that passed the earlier ones. A document is kept if no rule rejects it, so the order affects the cost but never which
documents are kept.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagpost.llm.batches import (
    Words,
    sanitize_texts,
    flat_values,
    offsets_to_run_ids,
    run_sums,
    iter_text_slices,
    text_spans,
)
from flagpost.operators.layout import repartition_if_small

SYMBOLS = b"#*$%&|<>"


class Profile:
    """Quality measures for a batch of texts, looked up by name. Each is computed lazily and cached."""

    def __init__(
        self, texts: pa.Array, cached_measures: dict[str, np.ndarray] | None = None
    ):
        self.texts = texts
        self._known = cached_measures or {}

    def __getitem__(self, measure: str) -> np.ndarray:
        if measure not in self._known:
            self._known[measure] = MEASURES[measure](self).astype(np.int64)
        return self._known[measure]

    def take(self, indices: np.ndarray) -> "Profile":
        """Return a profile of the texts at ``indices``, preserving their cached measures."""
        return Profile(
            self.texts.take(indices),
            {name: values[indices] for name, values in self._known.items()},
        )

    @cached_property
    def words(self) -> Words:
        return Words.of(self.texts)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """The text index and dictionary code of each non-blank line."""
        lines = pc.split_pattern(self.texts, "\n")
        non_blank = pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
        codes = lines.flatten().filter(non_blank).dictionary_encode().indices
        return (
            pc.list_parent_indices(lines).filter(non_blank).to_numpy(),
            codes.to_numpy(),
        )

    def sum_over_words(
        self, word_measure: Callable[[pa.Array], pa.Array | np.ndarray]
    ) -> np.ndarray:
        """Sum ``word_measure`` over the words of each text, evaluating it once per distinct word."""
        return run_sums(
            np.asarray(word_measure(self.words.vocabulary))[self.words.codes],
            self.words.offsets,
        )

    def count_by_text(self, text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(self.texts))


def _count_symbols(words: pa.Array) -> np.ndarray:
    data, offsets = flat_values(words)
    return run_sums(np.isin(data, list(SYMBOLS)), offsets)


def _count_duplicate_lines(profile: Profile) -> np.ndarray:
    text_indices, codes = profile.lines
    return profile["n_lines"] - profile.count_by_text(
        np.unique(text_indices << 32 | codes) >> 32
    )


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of 32-bit codes, assigning a unique code to each distinct pair."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _count_repeated_words(profile: Profile) -> np.ndarray:
    """Count the words covered by repeated trigrams in each text. A trigram can repeat only if its prefix does."""
    codes = profile.words.codes
    text_indices = offsets_to_run_ids(profile.words.offsets)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    ngram_codes = text_indices[starts]
    for shift in range(3):
        ngram_codes = _encode_pairs(ngram_codes, codes[starts + shift])
        repeated = np.bincount(ngram_codes)[ngram_codes] > 1
        starts = starts[repeated]
        ngram_codes = ngram_codes[repeated]
    covered = np.zeros(len(codes), bool)
    covered[starts[:, None] + np.arange(3)] = True
    return profile.count_by_text(text_indices[covered])


MEASURES: dict[str, Callable[[Profile], np.ndarray]] = {
    "n_words": lambda profile: profile.words.counts,
    "word_chars": lambda profile: profile.sum_over_words(pc.utf8_length),
    "n_symbols": lambda profile: profile.sum_over_words(_count_symbols),
    "n_capital_words": lambda profile: profile.sum_over_words(pc.utf8_is_upper),
    "n_letter_words": lambda profile: profile.sum_over_words(
        lambda words: pc.match_substring_regex(words, r"\pL")
    ),
    "n_lines": lambda profile: profile.count_by_text(profile.lines[0]),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
}


@dataclass(frozen=True)
class Rule:
    """A named predicate that returns a boolean mask of the texts to reject in a profile."""

    name: str
    rejects: Callable[[Profile], np.ndarray]


TOO_SHORT = Rule("too_short", lambda profile: profile["n_words"] < 50)
REPETITIVE = Rule(
    "repetitive",
    lambda profile: 100 * profile["n_repeat_words"] > 50 * profile["n_words"],
)

# Based on Rae et al., "Scaling language models" (2021), appendix A, excluding the English-specific rules.
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "repeated_lines",
        lambda profile: 100 * profile["n_dup_lines"] > 40 * profile["n_lines"],
    ),
    Rule(
        "symbol_heavy",
        lambda profile: 100 * profile["n_symbols"] > 25 * profile["n_words"],
    ),
    Rule(
        "shouting",
        lambda profile: 100 * profile["n_capital_words"] > 50 * profile["n_words"],
    ),
    Rule(
        "few_letters",
        lambda profile: 100 * profile["n_letter_words"] < 70 * profile["n_words"],
    ),
    Rule("tiny_words", lambda profile: profile["word_chars"] < 2 * profile["n_words"]),
    Rule("huge_words", lambda profile: profile["word_chars"] > 15 * profile["n_words"]),
)


def _compute_measures(
    texts: pa.Array, measures: Sequence[str]
) -> tuple[Profile, list[np.ndarray]]:
    profile = Profile(texts)
    return profile, [profile[measure] for measure in measures]


def order_rules(
    documents: DataFrame,
    rules: Sequence[Rule],
    measures: Sequence[str] = (),
    sample_rows: int = 2000,
) -> list[Rule]:
    """Order the rules by descending rejections per second, measured on about ``sample_rows`` sampled documents.

    A rule's rejection count excludes documents rejected by earlier rules. Its cost excludes the ``measures``, which
    are computed for every document anyway.
    """

    def benchmark_rules(batches):
        for _, texts in iter_text_slices(batches):
            profile, _ = _compute_measures(texts, measures)
            rejected, seconds = [], []
            for rule in rules:
                profile_copy = profile.take(np.arange(len(texts)))
                start = time.perf_counter()
                rejected.append(rule.rejects(profile_copy))
                seconds.append((time.perf_counter() - start) / len(texts))
            yield pa.record_batch(
                {
                    "rejected": np.transpose(rejected).tolist(),
                    "seconds": [seconds] * len(texts),
                }
            )

    if len(rules) < 2:
        return list(rules)
    sample_df = documents.select("text").sample(
        min(1.0, sample_rows / max(documents.count(), 1)), seed=0
    )
    results = sample_df.mapInArrow(
        benchmark_rules, "rejected array<boolean>, seconds array<double>"
    ).collect()
    rejected = np.array([row.rejected for row in results], bool).reshape(-1, len(rules))
    costs = (
        np.array([row.seconds for row in results]).reshape(-1, len(rules)).sum(axis=0)
        + 1e-9
    )

    ordered_rules = []
    remaining = list(range(len(rules)))
    while remaining:
        best = remaining.pop(
            np.argmax(rejected[:, remaining].sum(axis=0) / costs[remaining])
        )
        ordered_rules.append(rules[best])
        rejected = rejected[~rejected[:, best]]
    return ordered_rules


def first_rejections(profile: Profile, rules: Sequence[Rule]) -> pa.Array:
    """Return the name of the first rule that rejects each text, or null. Rejected texts skip the remaining rules."""
    rejected_by = np.full(len(profile.texts), None, object)
    remaining = np.arange(len(rejected_by))
    for rule in rules:
        if not len(remaining):
            break
        rejected = np.asarray(rule.rejects(profile))
        if rejected.any():
            rejected_by[remaining[rejected]] = rule.name
            remaining = remaining[~rejected]
            profile = profile.take(np.flatnonzero(~rejected))
    return pa.array(rejected_by, pa.string())


def _verdict(
    documents: DataFrame, rules: Sequence[Rule], measures: Sequence[str]
) -> Column:
    ordered_rules = order_rules(documents, rules, measures)

    def evaluate_slice(texts: pa.Array) -> pa.Array:
        profile, values = _compute_measures(sanitize_texts(texts), measures)
        rejected_by = first_rejections(profile, ordered_rules)
        return pa.StructArray.from_arrays(
            [*values, rejected_by.is_null(), rejected_by],
            [*measures, "kept", "rejected_by"],
        )

    @F.arrow_udf(
        "".join(f"{measure} long, " for measure in measures)
        + "kept boolean, rejected_by string"
    )
    def evaluate_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [evaluate_slice(texts[span]) for span in text_spans(texts)]
        )

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on its result.
    return evaluate_batch.asNondeterministic()(F.col("text").cast("string"))


def evaluate_quality(
    documents: DataFrame, rules: Sequence[Rule] = RULES, measures: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, the requested ``measures`` of its full ``text``, ``kept`` and ``rejected_by``.

    ``rejected_by`` names one failed rule; if several fail, which one depends on the benchmarked order. Null text is
    treated as empty, so all its measures are 0 and it is too short. Duplicate rows and null ids are evaluated
    normally, extra columns are ignored, and empty input produces empty output.
    """
    result_col = _verdict(documents, rules, measures).alias("verdict")
    return (
        repartition_if_small(documents.select("doc_id", "text"))
        .select("doc_id", result_col)
        .select("doc_id", "verdict.*")
    )


def drop_low_quality(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their columns."""
    return documents.filter(_verdict(documents, rules, ())["kept"])
