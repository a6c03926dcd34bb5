"""Predefined plans that run the corpus operators on a directory of tables. Each takes ``(spark, data_dir)``.

When an operator's output is as large as the corpus, its plan returns checksums so the output can be audited.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagpost.llm.bpe import encode_documents
from flagpost.llm.language_model import score_language
from flagpost.llm.minhash import Similarity
from flagpost.llm.mixing import cyclic_weights, plan_mix, word_count
from flagpost.llm.near_duplicates import near_duplicate_classes
from flagpost.llm.quality import REPETITIVE, TOO_SHORT, evaluate_quality
from flagpost.llm.sharding import write_shards
from flagpost.llm.token_files import TokenStream
from flagpost.llm.toxicity import ToxicityModel, ToxicityTrainer, score_toxicity
from flagpost.llm.url_filter import evaluate_urls
from flagpost.llm.vector_search import PivotIndex, quantize_embeddings
from flagpost.operators.layout import repartition_if_small
from flagpost.session import scratch_folder

# Mix settings: round-robin source weights, mix size relative to the corpus, and maximum copies per document.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2

# The host, path and verdict of each URL rule.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the full table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def _fold_id(n_folds: int) -> Column:
    """Assign a document to a fold by hashing its id. A null id gives a null fold."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and the SHA-256 of its token ids and decoded text."""
    return encode_documents(
        read_corpus_table(spark, data_dir, "documents"), decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    documents = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = repartition_if_small(
        documents.select("doc_id", "source", "text")
    ).select("doc_id", "source", word_count().alias("size"))
    plan = plan_mix(
        doc_sizes, cyclic_weights(documents, SOURCE_WEIGHTS), MIX_SHARE, MAX_COPIES
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return evaluate_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to 24 shards of equal row count and read back each document's size, checksum and position."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", F.col("text").cast("string")
    )
    return write_shards(documents, scratch_folder(spark, "shards"), shards=24).select(
        "doc_id",
        (F.octet_length(_text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(_text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on four of five folds of the ``labels`` table, holding out fold 0."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(_fold_id(5) != 0)
    return ToxicityTrainer().fit(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score (0 to 1), predicted label, and whether it was held out from training."""
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", (_fold_id(5) == 0).alias("held_out"), "score", predicted
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to token files and read back each document's start offset, token count and checksum."""
    stream = TokenStream(spark, scratch_folder(spark, "tokens"))
    stream.write(read_corpus_table(spark, data_dir, "documents"), end_id=1)
    return stream.documents(packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to steps of 1/64 and return the top 20 neighbours by inner product for every 20th id."""
    index = PivotIndex(
        quantize_embeddings(read_corpus_table(spark, data_dir, "embeddings"), scale=64)
    )
    return index.neighbours(F.col("vec_id") % 20 == 0, k=20)


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity, training on six of seven folds. Fold 2 is held out."""
    scored = score_language(
        read_corpus_table(spark, data_dir, "documents"), trains=_fold_id(7) != 2
    )
    return scored.withColumn("trained", ~F.col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class (Jaccard >= 0.85 on three-word shingles) and whether it is kept."""
    classes = near_duplicate_classes(
        read_corpus_table(spark, data_dir, "documents"), Similarity(3, 0.85)
    )
    return classes.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality(
        read_corpus_table(spark, data_dir, "documents"), measures=metrics
    )
    base_failed = (TOO_SHORT.rejects(evaluated) | REPETITIVE.rejects(evaluated)).alias(
        "base_failed"
    )
    return evaluated.select("doc_id", *metrics, base_failed, "kept")
