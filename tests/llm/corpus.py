"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Names that the operators use for their own output and intermediate columns.
CONFLICTING_COLUMNS = "key copies slot SHARD origin place size score ids node count group verdict lot host row pivot".split()

_SYLLABLES = "ba ke lo mi nu ra se ti vo za an el ir ost und ür é".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "  two   words\n",
    "İstanbul ΣΑΣ Straße e\u0301 \u0301x ǅ",
    "no\u00a0break\u2028here\x1cor\x85there \x00 nul",
    "漢字だけで空白のない長い文章" * 120,
    "it's <|endoftext|>we'll<|startoftext|> 3.14 #$%&|<> 🙂🙂",
    "line a\nline b\n\nline a\n \nline a\r\n \n",
    "again and again and " * 700,
    "x" * 9000,
    generate_text(1, 60_000),
]

EDGE_CASE_ROWS = [
    (doc_id, text, ["b", "a", None, "É"][doc_id % 4])
    for doc_id, text in enumerate(EDGE_CASE_TEXTS)
] + [
    (None, generate_text(2, 80), "a"),
    (None, None, None),
    (-5, generate_text(3, 70), "a"),
    (50, generate_text(4, 90), "b"),
    (50, generate_text(4, 90), "b"),
    (50, generate_text(5, 90), "b"),
    (2**62, generate_text(4, 90), "a"),
]


def documents(spark, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, source)`` tuples or plain texts, adding collision-prone column names."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row, "a")
        for doc_id, row in enumerate(rows)
    ]
    return with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = {
        name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.`name"]
    } | {"tags": F.create_map(F.lit(1), F.lit(2))}
    return df.withColumns(extra_cols)


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert a DataFrame or an iterable of rows to a deterministically sorted list of tuples."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
