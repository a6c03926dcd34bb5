"""Score texts with a hierarchical Pitman-Yor bigram model (Teh, ACL 2006) trained on the corpus itself.

The model uses the Chinese restaurant process (CRP) representation. Each context word has its own CRP, whose customers
are the training tokens that follow it. Every table in a context CRP adds one customer to a parent CRP shared by all
contexts. The parent's base distribution is uniform over the vocabulary plus one unknown word.

Table counts are inferred by blocked Gibbs sampling. Given one auxiliary gamma variable per CRP and a sample of the
parent distribution, they are conditionally independent, so each block of text resamples the bigrams it owns and a
sweep shuffles only per-word sums. The parent sample is a Dirichlet draw normalized by its expected sum. A token's
probability is the mean of its predictive probabilities over the last few sweeps.

Counts are never pruned, and neither the vocabulary nor the model is ever collected on a single node. Words and bigrams
are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagpost.llm.batches import (
    Words,
    sanitize_texts,
    coalesce_batches,
    lengths_to_offsets,
    splitmix64,
    is_run_start,
    hash_strings,
    text_spans,
)
from flagpost.llm.block_sums import (
    PARTS_SCHEMA,
    KeySums,
    Parts,
    for_each_block,
    build_parts_table,
)
from flagpost.llm.seating import derive_keys, sample_table_counts, sample_gamma
from flagpost.llm.staging import StagedTable, materialize
from flagpost.operators.layout import repartition_if_small

# Approximate amount of text per block.
BLOCK_BYTES = 8 << 20

_SCORES_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _tokenize_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's parts: ``words`` (sorted hashes), ``tokens`` (indices into ``words``) and ``documents``."""
    slices = (
        batch[span]
        for batch in batches
        for span in text_spans(batch["text"], block_bytes // 8)
    )
    for batch_index, batch in enumerate(coalesce_batches(slices, block_bytes)):
        words = Words.of(pc.ascii_lower(sanitize_texts(batch["text"])))
        # The empty string is the end-of-text token, since it can never be a real word.
        hashes = hash_strings(
            pa.concat_arrays([words.vocabulary, pa.array([""], words.vocabulary.type)])
        )
        keys, word_indices = np.unique(hashes.view(np.int64), return_inverse=True)
        tokens = word_indices[
            np.insert(words.codes, words.offsets[1:], len(hashes) - 1)
        ]
        ids = batch["doc_id"]
        documents = [
            *map(np.asarray, (ids.fill_null(0), ids.is_null(), batch["trained"])),
            words.counts + 1,
        ]
        block = splitmix64(
            np.array([TaskContext.get().partitionId() << 32 | batch_index], np.uint64)
        ).view(np.int64)[0]
        parts = {"words": [keys], "tokens": [tokens], "documents": documents}
        yield from build_parts_table(
            (block, part, 0, matrix) for part, matrix in parts.items()
        ).to_batches()


class _Bigrams:
    """A block's distinct bigrams (``context``, next word ``dish``), sorted by key. End-of-text precedes every text."""

    def __init__(self, parts: Parts):
        (words,), (tokens,) = parts["words"], parts["tokens"]
        prev_tokens = np.roll(tokens, 1)
        keys = derive_keys(words, 0).view(np.int64)[prev_tokens] + words[tokens]
        order = np.argsort(keys)
        keys = keys[order]
        is_first = is_run_start(keys)
        unique_indices = order[is_first]
        self.keys = keys[is_first]
        self.context = prev_tokens[unique_indices]
        self.dish = tokens[unique_indices]
        self.of_token = np.empty(len(order), np.int32)
        self.of_token[order] = np.cumsum(is_first) - 1


def _estimate_discount(n_singletons: int, n_doubletons: int) -> float:
    """Estimate the discount from the number of types seen exactly once and exactly twice (Ney et al., 1994)."""
    return min(
        max((n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2), 0.1), 0.95
    )


def _count_of_counts(counts: np.ndarray) -> dict[str, int]:
    return {"once": np.sum(counts == 1), "twice": np.sum(counts == 2)}


@dataclass(frozen=True)
class _SamplerState:
    """Global sampler state after one ``sweep``, shared by all tasks.

    Per-word state is stored in a part of each block: the word's training token count, the table count of its context
    CRP, and its customer and table counts in the parent CRP.
    """

    sweep: int
    seed: int
    strength: float
    discount: float
    parent_discount: float
    tokens: int
    vocabulary: int
    parent_customers: int
    parent_tables: int

    def of_words(self, parts: Parts) -> np.ndarray:
        return parts[f"sweep {self.sweep}"][:-1]

    def _lots(self, keys: np.ndarray, stream_id: int) -> np.ndarray:
        return derive_keys(keys, (self.seed * 4096 + self.sweep) * 8 + stream_id)

    def parent_weights(self, parts: Parts) -> np.ndarray:
        """Return the parent's predictive probabilities, multiplied by ``strength + parent_customers``."""
        _, _, customer_counts, table_counts = self.of_words(parts)
        base_weight = (self.strength + self.parent_discount * self.parent_tables) / (
            self.vocabulary + 1
        )
        return customer_counts - self.parent_discount * table_counts + base_weight

    def reseat_contexts(self, parts: Parts) -> np.ndarray:
        """Sample the next sweep's table counts for the repeated bigrams this block owns."""
        (words,), (context, next_word, counts) = parts["words"], parts["repeated"]
        active = np.flatnonzero(
            np.bincount(np.concatenate([context, next_word]), minlength=len(words))
        )
        context_draws, parent_draws = np.empty((2, len(words)))
        shapes = self.strength / self.discount + self.of_words(parts)[1, active]
        context_draws[active] = self.discount * sample_gamma(
            shapes, self._lots(words[active], 1)
        )
        parent_draws[active] = sample_gamma(
            self.parent_weights(parts)[active], self._lots(words[active], 2)
        )
        rates = (
            context_draws[context]
            * parent_draws[next_word]
            / (self.strength + self.parent_customers)
        )
        keys = (
            splitmix64(words.view(np.uint64)[context])
            + words.view(np.uint64)[next_word]
        )
        return sample_table_counts(counts, rates, self.discount, self._lots(keys, 3))

    def reseat_parent(self, words: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Sample the next sweep's parent table counts, given each word's updated customer count."""
        shape = np.array([self.strength / self.parent_discount + self.parent_tables])
        rate = (
            self.parent_discount
            * sample_gamma(shape, self._lots(np.zeros(1, np.int64), 4))
            / (self.vocabulary + 1)
        )
        return sample_table_counts(
            counts,
            np.repeat(rate, len(words)),
            self.parent_discount,
            self._lots(words, 5),
        )


def _emit_bigram_counts(parts: Parts) -> list[np.ndarray]:
    bigrams, (_, _, trained, lengths) = _Bigrams(parts), parts["documents"]
    return [
        bigrams.keys,
        np.bincount(
            bigrams.of_token[np.repeat(trained == 1, lengths)],
            minlength=len(bigrams.keys),
        ),
    ]


def _build_sweep_inputs(block: int, parts: Parts) -> pa.Table:
    """Build a block's Gibbs sweep inputs. Each bigram is owned by one block, and a singleton always has one table."""
    bigrams, (counts, owned), (_, _, trained, lengths) = (
        _Bigrams(parts),
        parts["pairs"],
        parts["documents"],
    )
    singletons = np.flatnonzero(counts * owned == 1)
    repeated = np.flatnonzero(counts * owned > 1)
    word_indices = [
        parts["tokens"][0][np.repeat(trained == 1, lengths)],
        bigrams.context[singletons],
        bigrams.dish[singletons],
    ]
    sweep_inputs = {
        "words": parts["words"],
        "fixed": [
            np.bincount(indices, minlength=parts["words"].size)
            for indices in word_indices
        ],
        "repeated": [
            bigrams.context[repeated],
            bigrams.dish[repeated],
            counts[repeated],
        ],
    }
    return build_parts_table(
        (block, part, 0, matrix) for part, matrix in sweep_inputs.items()
    )


def _run_gibbs_sweep(
    input_dfs: list[DataFrame], block_count: int, prev_state: _SamplerState | None
) -> KeySums:
    """Resample the table counts of every CRP. The first sweep initializes each CRP with one table per word type."""

    def emit_word_counts(parts: Parts) -> list[np.ndarray]:
        (
            (words,),
            (tokens, context_tables, parent_customers),
            (context, next_word, _),
        ) = (parts["words"], parts["fixed"], parts["repeated"])
        table_counts = prev_state.reseat_contexts(parts) if prev_state else 1
        np.add.at(context_tables, context, table_counts)
        np.add.at(parent_customers, next_word, table_counts)
        return [words, tokens, context_tables, parent_customers]

    def update_parent(
        words: np.ndarray, sums: np.ndarray
    ) -> tuple[list[np.ndarray], dict[str, int]]:
        tokens, _, customers = sums
        table_counts = (
            prev_state.reseat_parent(words, customers)
            if prev_state
            else np.minimum(customers, 1)
        )
        totals = {
            "tokens": tokens,
            "vocabulary": tokens > 0,
            "parent_customers": customers,
            "parent_tables": table_counts,
        }
        return [*sums, table_counts], {
            name: values.sum() for name, values in totals.items()
        } | _count_of_counts(customers)

    return KeySums(
        input_dfs,
        f"sweep {prev_state.sweep + 1 if prev_state else 0}",
        block_count,
        emit_word_counts,
        update_parent,
    )


def _sum_table_counts(
    block: int, parts: Parts, prev_states: list[_SamplerState]
) -> pa.Table:
    """Sum the table counts of the bigrams a block owns over the sweeps that follow ``prev_states``.

    Sweeps store no per-bigram state, but sampling is deterministic, so the draws can be recomputed.
    """
    return build_parts_table(
        [
            (
                block,
                "seated",
                0,
                [sum(state.reseat_contexts(parts) for state in prev_states)],
            )
        ]
    )


def _emit_table_counts(parts: Parts) -> list[np.ndarray]:
    counts, owned = parts["pairs"]
    table_counts = np.zeros(np.sum(counts > 1), np.int64)
    table_counts[owned[counts > 1] == 1] = parts["seated"][0]
    return [_Bigrams(parts).keys[counts > 1], table_counts]


def _scores(parts: Parts, states: list[_SamplerState]) -> pa.Table:
    bigrams, (bigram_counts, _), (ids, id_is_null, trained, lengths) = (
        _Bigrams(parts),
        parts["pairs"],
        parts["documents"],
    )
    model = states[0]
    unigram_counts = model.of_words(parts)[0]
    mean_tables = np.minimum(bigram_counts, 1.0)
    mean_tables[bigram_counts > 1] = (
        parts["tables"][0] / len(states) if "tables" in parts else 0
    )
    weights = bigram_counts - model.discount * mean_tables
    for state in states:
        backoff_weights = (
            state.strength + state.discount * state.of_words(parts)[1]
        ) / len(states)
        parent_probs = state.parent_weights(parts) / (
            state.strength + state.parent_customers
        )
        weights += backoff_weights[bigrams.context] * parent_probs[bigrams.dish]
    # A word's context count equals its unigram count, because end-of-text both closes a text and opens one.
    log_probs = np.log10(weights / (model.strength + unigram_counts[bigrams.context]))
    base_log_probs = np.log10(
        (unigram_counts + 1) / (model.tokens + model.vocabulary + 1)
    )

    (tokens,), starts = parts["tokens"], lengths_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "doc_id": pa.array(ids, mask=id_is_null == 1),
            "trained": trained == 1,
            "n_tokens": lengths,
            "n_known": np.add.reduceat(
                (unigram_counts > 0)[tokens], starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(ids), model.tokens),
            "base_score": np.add.reduceat(base_log_probs[tokens], starts),
            "score": np.add.reduceat(log_probs[bigrams.of_token], starts),
        }
    )


def score_language(
    documents: DataFrame,
    trains: Column,
    strength: float = 10.0,
    burn_in: int = 3,
    samples: int = 3,
    seed: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where ``trains`` is true, then score the full ``text`` of every row.

    A text's tokens are its ASCII-lowercased words plus one end-of-text token. Each output row has the integer
    ``doc_id``, a ``trained`` flag, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (total
    training tokens), ``score`` (log10 probability), ``perplexity`` and ``base_score`` (log10 probability under an
    add-one unigram model). Predictions are averaged over ``samples`` sweeps after ``burn_in``. Discounts are estimated
    from the counts. The result depends on the rows and the seed, not on partitioning or row order.

    A null text is treated as empty and has only the end-of-text token. Rows where ``trains`` is null are excluded from
    training; with no training data, every token is the unknown word and has probability 1. Duplicate rows each count,
    null ids are scored normally, extra columns are ignored, and empty input returns an empty result.
    """
    if strength <= 0 or samples < 1:
        raise ValueError("the strength and the number of samples must be positive")
    trained = F.coalesce(trains, F.lit(False)).alias("trained")
    texts = repartition_if_small(
        documents.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string"), trained
        )
    )
    blocks = StagedTable(
        texts.mapInArrow(
            lambda batches: _tokenize_into_blocks(batches, block_bytes), PARTS_SCHEMA
        )
    )
    block_count = blocks.rows.filter("part = 'words'").count()

    bigram_counts = KeySums(
        [blocks.rows],
        "pairs",
        block_count,
        _emit_bigram_counts,
        lambda _, sums: (sums, _count_of_counts(sums)),
    )
    totals = bigram_counts.totals()
    discount = _estimate_discount(totals.get("once", 0), totals.get("twice", 0))
    sweep_inputs = StagedTable(
        for_each_block([blocks.rows, bigram_counts.rows], _build_sweep_inputs)
    )

    states: list[_SamplerState] = []
    sweeps: list[KeySums] = []
    for sweep_index in range(1 + burn_in + samples):
        prev_state = states[-1] if states else None
        sweeps.append(
            _run_gibbs_sweep(
                [sweep_inputs.rows, *(sweep.rows for sweep in sweeps[-1:])],
                block_count,
                prev_state,
            )
        )
        totals = sweeps[-1].totals()
        parent_discount = (
            prev_state.parent_discount
            if prev_state
            else _estimate_discount(totals.get("once", 0), totals.get("twice", 0))
        )
        sizes = (
            totals.get(name, 0)
            for name in ("tokens", "vocabulary", "parent_customers", "parent_tables")
        )
        states.append(
            _SamplerState(
                sweep_index, seed, strength, discount, parent_discount, *sizes
            )
        )
        if len(sweeps) > samples + 1:
            sweeps.pop(0).discard()

    prev_states = states[-samples - 1 : -1]
    sampled_states = states[-samples:]
    replay_inputs = [sweep_inputs.rows, *(sweep.rows for sweep in sweeps[:-1])]
    owned_table_counts = StagedTable(
        for_each_block(
            replay_inputs,
            lambda block, parts: _sum_table_counts(block, parts, prev_states),
        )
    )
    sweep_inputs.discard()
    sweeps.pop(0).discard()
    table_counts = KeySums(
        [blocks.rows, bigram_counts.rows, owned_table_counts.rows],
        "tables",
        block_count,
        _emit_table_counts,
    )

    model = (blocks, bigram_counts, table_counts, *sweeps)
    scores = materialize(
        for_each_block(
            [table.rows for table in model],
            lambda _, parts: _scores(parts, sampled_states),
            _SCORES_SCHEMA,
        )
    )
    for table in (owned_table_counts, *model):
        table.discard()
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )
