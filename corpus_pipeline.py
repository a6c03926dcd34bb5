"""Five-stage pipeline that turns raw documents into a tokenized training mix.

    python corpus_pipeline.py <data_dir> <output>

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. Its output is
staged as Parquet and read back by the next stage, so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagpost.llm.bpe import encode_documents
from flagpost.llm.mixing import cyclic_weights, mix
from flagpost.llm.near_duplicates import drop_near_duplicates
from flagpost.llm.plans import (
    MAX_COPIES,
    MIX_SHARE,
    SOURCE_WEIGHTS,
    read_corpus_table,
    toxicity_model,
)
from flagpost.llm.quality import drop_low_quality
from flagpost.llm.staging import StagedTable
from flagpost.llm.toxicity import drop_toxic
from flagpost.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    return drop_low_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using an 80% similarity threshold on five-word shingles."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting zero, one or two copies of each."""
    return mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_COPIES)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row, returning its ``doc_id``, token ``ids``, token count and the SHA-256 of the decoded text."""
    return encode_documents(docs, decode=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in STAGES:
        table = StagedTable(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.discard()
        docs, previous_table = table.rows, table
    return docs


def main() -> None:
    """Run the pipeline over a folder of tables, and write the token ids as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
