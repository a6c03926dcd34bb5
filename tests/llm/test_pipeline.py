from collections import Counter

import pytest

import corpus_pipeline
from flagpost.llm.staging import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples, documents, generate_text

# The insult is made up for the test.
TOXIC_ROWS = [
    (1000 + i, generate_text(1000 + i, 70) + " grumblewort" * 3, "a") for i in range(40)
]
CLEAN_ROWS = [
    (2000 + i, generate_text(2000 + i, 60 + i), "abc"[i % 3]) for i in range(120)
]
DUPLICATE_ROWS = [
    (3000, CLEAN_ROWS[100][1], "a"),
    (3001, CLEAN_ROWS[110][1] + " more", "b"),
]


def write_input_tables(spark, input_dir, rows, labels) -> str:
    documents(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


def test_each_stage_transforms_previous_stage_output(spark, tokenizer, tmp_path):
    labels = [(row[0], 1) for row in TOXIC_ROWS[:30]] + [
        (row[0], 0) for row in CLEAN_ROWS
    ]
    input_dir = write_input_tables(
        spark,
        tmp_path,
        EDGE_CASE_ROWS + TOXIC_ROWS + CLEAN_ROWS + DUPLICATE_ROWS,
        labels,
    )
    stage_dfs = [spark.read.parquet(f"{input_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], input_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    raw, high_quality, non_toxic, deduplicated, mixed, _ = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert raw - high_quality == Counter([*range(13), None])
    assert high_quality - non_toxic == Counter(row[0] for row in TOXIC_ROWS)
    assert non_toxic - deduplicated == Counter([3000, 3001, 50, 2**62])
    assert set(mixed) <= set(deduplicated) and all(
        mixed[doc_id] <= 2 * deduplicated[doc_id] for doc_id in mixed
    )
    words_before_mix, words_after_mix = (
        sum(len(row.text.split()) for row in df.collect()) for df in stage_dfs[3:5]
    )
    assert words_after_mix == pytest.approx(1.5 * words_before_mix, abs=30_000)
    expected = [
        (row.doc_id, tokenizer.encode(row.text, add_special_tokens=False).ids)
        for row in stage_dfs[4].collect()
    ]
    assert to_sorted_tuples(stage_dfs[5]["doc_id", "ids"]) == to_sorted_tuples(expected)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [], [])).count()
        == 0
    )
