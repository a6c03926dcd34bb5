import pytest
from tokenizers import Tokenizer

from flagpost.llm.tokenizing import default_tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(spark, sample_dir) -> list[tuple]:
    df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    return [tuple(row) for row in df.select("doc_id", "text", "source").collect()]
