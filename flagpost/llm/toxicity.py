"""A bag-of-subwords toxicity classifier, based on Joulin et al., "Bag of tricks for efficient text classification".

Each character n-gram of each word is hashed to a bucket in an embedding table. A text is represented by the mean of
its n-gram embeddings, which feeds a linear softmax layer. Embeddings and softmax are trained jointly. An unseen
misspelling still shares most of its n-grams, and therefore most of its embeddings, with the original word.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagpost.llm.batches import (
    Words,
    sanitize_texts,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_sums,
    splitmix64,
    is_run_start,
    text_spans,
)
from flagpost.llm.staging import StagedTable
from flagpost.operators.layout import sample_by_hash, repartition_if_small

# N-gram lengths in characters. Each word is lowercased and padded with a space on both sides.
NGRAM_LENGTHS = range(3, 7)

# Texts with fewer n-grams are padded with zero vectors, so one spurious n-gram cannot flag a short text as toxic.
MIN_NGRAMS = 500


@dataclass(frozen=True)
class SubwordBags:
    """The n-grams of a batch of texts, mapped text to words and word to n-grams so each word is split only once.

    ``grams`` indexes into ``buckets``, the hash buckets in use; ``sizes`` holds the total n-gram count of each text.
    """

    buckets: np.ndarray
    grams: np.ndarray
    word_of_gram: np.ndarray
    words: np.ndarray
    text_of_word: np.ndarray
    vocabulary_size: int
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table_size: int) -> "SubwordBags":
        words = Words.of(texts)
        vocabulary = pc.utf8_lower(words.vocabulary)
        offsets = lengths_to_offsets(pc.utf8_length(vocabulary).to_numpy() + 2)
        padded = " " + "  ".join(vocabulary.to_numpy(zero_copy_only=False)) + " "
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")[
            : offsets[-1]
        ].astype(np.uint64)
        char_word_ids = offsets_to_run_ids(offsets).astype(np.int32)

        hashes, bucket_ids, word_ids = code_points, [], []
        for length in range(2, NGRAM_LENGTHS.stop):
            hashes = splitmix64(hashes[:-1] ^ (code_points[length - 1 :] << 32))
            if length in NGRAM_LENGTHS:
                within_word = (
                    char_word_ids[: len(hashes)] == char_word_ids[length - 1 :]
                )
                bucket_ids.append(
                    (((hashes[within_word] >> 32) * table_size) >> 32).view(np.int64)
                )
                word_ids.append(char_word_ids[: len(hashes)][within_word])
        bucket_ids = np.concatenate(bucket_ids)
        word_ids = np.concatenate(word_ids)
        is_used = np.zeros(table_size, bool)
        bucket_to_index = np.empty(table_size, np.int32)
        is_used[bucket_ids] = True
        buckets = np.flatnonzero(is_used)
        bucket_to_index[buckets] = np.arange(len(buckets))
        sizes = run_sums(
            np.bincount(word_ids, minlength=len(vocabulary))[words.codes], words.offsets
        ).clip(MIN_NGRAMS)
        return cls(
            buckets,
            bucket_to_index[bucket_ids],
            word_ids,
            words.codes,
            offsets_to_run_ids(words.offsets),
            len(vocabulary),
            sizes,
        )

    def only(self, bucket_mask: np.ndarray) -> "SubwordBags":
        """Filter the bags to the buckets in ``bucket_mask``. Dropped n-grams still count, as zero vectors."""
        is_selected = bucket_mask[self.buckets]
        ngram_mask = is_selected[self.grams]
        word_mask = (
            np.bincount(self.word_of_gram[ngram_mask], minlength=self.vocabulary_size)
            > 0
        )[self.words]
        return replace(
            self,
            buckets=self.buckets[is_selected],
            grams=(np.cumsum(is_selected, dtype=np.int32) - 1)[self.grams[ngram_mask]],
            word_of_gram=self.word_of_gram[ngram_mask],
            words=self.words[word_mask],
            text_of_word=self.text_of_word[word_mask],
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``bucket_values`` over the n-grams of each text."""
        word_sums = np.bincount(
            self.word_of_gram, bucket_values[self.grams], self.vocabulary_size
        )
        return (
            np.bincount(self.text_of_word, word_sums[self.words], len(self.sizes))
            / self.sizes
        )

    def hand_back(self, text_values: np.ndarray) -> np.ndarray:
        """Backpropagate each text's value to its n-gram buckets. This is the transpose of :meth:`average`."""
        return self._to_buckets(
            self.words, (text_values / self.sizes)[self.text_of_word]
        )

    def uses(self, text_mask: np.ndarray) -> np.ndarray:
        """Count occurrences of each bucket in the texts selected by ``text_mask``, counting a word once per text."""
        pairs = np.sort(
            (self.text_of_word << 32 | self.words)[text_mask[self.text_of_word]]
        )
        return self._to_buckets(pairs[is_run_start(pairs)] & 0xFFFFFFFF, None)

    def _to_buckets(
        self, word_ids: np.ndarray, weights: np.ndarray | None
    ) -> np.ndarray:
        word_sums = np.bincount(word_ids, weights, self.vocabulary_size)
        return np.bincount(self.grams, word_sums[self.word_of_gram], len(self.buckets))


def _sigmoid(logit_diff: np.ndarray) -> np.ndarray:
    """Compute a two-class softmax from the difference between the logits."""
    return np.exp(-np.logaddexp(0, -logit_diff))


@dataclass(frozen=True)
class ToxicityModel:
    """Embedding ``vectors`` for ``buckets`` (all other buckets are zero) and a softmax layer over (clean, toxic)."""

    table_size: int
    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability. The projection is linear, so it is applied before averaging."""
        logit_diffs = np.zeros(self.table_size)
        logit_diffs[self.buckets] = self.vectors @ np.diff(self.weights).ravel()
        bags = (
            SubwordBags.of(sanitize_texts(texts[span]), self.table_size)
            for span in text_spans(texts)
        )
        averages = [bag.average(logit_diffs[bag.buckets]) for bag in bags]
        return _sigmoid(np.concatenate([[], *averages]) + np.diff(self.biases))

    def score(self, spark: SparkSession, text_column: str = "text") -> Column:
        """Return :meth:`probabilities` as a column. The table size bounds the size of the broadcast model."""
        broadcast_model = spark.sparkContext.broadcast(vars(self))

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            return pa.array(ToxicityModel(**broadcast_model.value).probabilities(texts))

        # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on its result.
        return predict_probability.asNondeterministic()(
            F.col(text_column).cast("string")
        )


@dataclass(frozen=True)
class ToxicityTrainer:
    """Fits a :class:`ToxicityModel` with minibatch AdaGrad on a bounded sample of the labelled documents.

    The sample is capped at ``rows_per_class`` untruncated texts and ``bytes_per_class`` bytes per class. A text larger
    than half the byte limit is skipped, as it would crowd out the other examples.

    Toxic texts consist mostly of harmless words, which unregularized training would overfit. Each n-gram's learning
    rate therefore grows with the log ratio of its frequency in toxic versus clean texts, and n-grams with a log ratio
    below ``least_evidence`` keep a zero embedding.
    """

    rows_per_class: int = 4000
    bytes_per_class: int = 16 << 20
    table_size: int = 1 << 20
    dimensions: int = 8
    batch_size: int = 128
    steps: int = 400
    learning_rate: float = 0.5
    least_evidence: float = 0.4
    seed: int = 0

    def fit(self, documents: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Train on the ``text`` of the ``documents`` whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

        Other labels and null ids are ignored, null text is treated as empty, and texts are deduplicated per label.
        With no training examples, every text scores just below 0.5.
        """
        examples = self.sample(documents, labels)
        return self.fit_texts(
            sanitize_texts(examples["text"]), examples["toxic"].to_numpy() == 1
        )

    def sample(self, documents: DataFrame, labels: DataFrame) -> pa.Table:
        """Return the ``(toxic, text)`` training examples for :meth:`fit`, in a deterministic order set by the seed."""
        labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna().distinct()
        sample_hash = F.xxhash64(F.lit(self.seed), "doc_id")
        clean_labels, toxic_labels = (
            sample_by_hash(
                labels.filter(f"toxic = {label}"), sample_hash, self.rows_per_class
            )
            for label in (0, 1)
        )
        labelled_df = documents.select("doc_id", F.col("text").cast("string")).join(
            F.broadcast(clean_labels.union(toxic_labels)), "doc_id"
        )
        examples = StagedTable(
            labelled_df.select(
                "toxic", "text", F.xxhash64(F.lit(self.seed), "text").alias("lot")
            ).distinct()
        )
        class_window = Window.partitionBy("toxic").orderBy("lot")
        text_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
        capped_sample = (
            examples.rows.filter(text_bytes <= self.bytes_per_class // 2)
            .withColumn("place", F.row_number().over(class_window))
            .filter(F.col("place") <= self.rows_per_class)
            .withColumn("bytes", F.sum(text_bytes).over(class_window))
            .filter(F.col("bytes") <= self.bytes_per_class)
            .toArrow()
        )
        examples.discard()
        return capped_sample.sort_by([("lot", "ascending"), ("toxic", "ascending")])

    def _evidence(
        self, batches: list[tuple[pa.Array, np.ndarray]], pseudocount: float = 20
    ) -> np.ndarray:
        """Return each bucket's log frequency ratio in toxic versus clean texts, smoothed towards 0."""
        counts = np.zeros((2, self.table_size), np.float32)
        for texts, is_toxic in batches:
            bags = SubwordBags.of(texts, self.table_size)
            counts[:, bags.buckets] += [bags.uses(~is_toxic), bags.uses(is_toxic)]
        class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
        return np.diff(np.log(counts / class_fractions + pseudocount), axis=0)[0]

    def fit_texts(self, texts: pa.Array, is_toxic: np.ndarray) -> ToxicityModel:
        """Fit a model to texts and their boolean labels. The texts must already be in random order."""
        rng = np.random.default_rng(self.seed)
        spans = [
            slice(start, start + self.batch_size)
            for start in range(0, len(texts), self.batch_size)
        ]
        log_ratios = self._evidence([(texts[span], is_toxic[span]) for span in spans])
        is_trainable = log_ratios >= self.least_evidence
        batches = [
            (
                SubwordBags.of(texts[span], self.table_size).only(is_trainable),
                is_toxic[span],
            )
            for span in spans
        ]
        median_size = np.median(
            np.concatenate([[MIN_NGRAMS], *(bags.sizes for bags, _ in batches)])
        )

        buckets = np.flatnonzero(is_trainable)
        bucket_to_row = np.cumsum(is_trainable) - 1
        learning_rates = self.learning_rate * log_ratios[buckets] ** 3
        vectors = np.zeros((len(buckets), self.dimensions))
        weights = rng.normal(size=(self.dimensions, 2))
        biases = np.log([(~is_toxic).sum() + 1.1, is_toxic.sum() + 1.0])
        vector_sq_grads = np.zeros(len(buckets))
        weight_sq_grads = np.zeros_like(weights)
        bias_sq_grads = np.zeros(2)
        for step in range(self.steps if batches else 0):
            bags, labels = batches[step % len(batches)]
            rows = bucket_to_row[bags.buckets]
            weight_diff = np.diff(weights).ravel()
            errors = (
                _sigmoid(bags.average(vectors[rows] @ weight_diff) + np.diff(biases))
                - labels
            )
            # Downweight short texts because their averages are noisy.
            errors *= np.minimum(bags.sizes / median_size, 1) / len(labels)
            bucket_grad = bags.hand_back(errors)
            weight_grad = np.outer(bucket_grad @ vectors[rows], [-1, 1])
            bias_grad = errors.sum() * np.array([-1, 1])
            vector_sq_grads[rows] += bucket_grad**2 * np.mean(weight_diff**2)
            weight_sq_grads += weight_grad**2
            bias_sq_grads += bias_grad**2
            vectors[rows] -= np.outer(
                learning_rates[rows]
                * bucket_grad
                / (np.sqrt(vector_sq_grads[rows]) + 1e-6),
                weight_diff,
            )
            weights -= (
                self.learning_rate * weight_grad / (np.sqrt(weight_sq_grads) + 1e-6)
            )
            biases -= self.learning_rate * bias_grad / (np.sqrt(bias_sq_grads) + 1e-6)
        return ToxicityModel(
            self.table_size, buckets, vectors.astype(np.float32), weights, biases
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and the ``score`` of its full ``text``, from 0 (clean) to 1 (toxic).

    Null or empty text gets the model's bias-only score. Duplicate rows and null ids are scored like any other row,
    extra columns are ignored, and empty input produces empty output.
    """
    score = model.score(documents.sparkSession).alias("score")
    return repartition_if_small(documents.select("doc_id", "text")).select(
        "doc_id", score
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return documents.filter(model.score(documents.sparkSession) < threshold)
