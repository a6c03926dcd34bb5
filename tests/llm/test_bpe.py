import hashlib
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flagpost.llm import plans
from flagpost.llm.bpe import (
    split_into_chunks,
    decode_documents,
    encode_chunked,
    encode_documents,
)
from flagpost.llm.tokenizing import Codec, default_tokenizer, unpack_ids
from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples, documents, generate_text

TEXT_FRAGMENTS = [
    " ",
    " ",
    " ",
    "  ",
    "\n",
    "\u00a0",
    *"'s ' e \u0301 Σ the ing 42 !? 漢 \x02 <|endoftext|>".split(),
]


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_chunk_boundaries_are_independent_of_passage_offset():
    passage = generate_text(1, 2000)
    texts = [
        generate_text(2, 31) + passage,
        generate_text(3, 500) + passage + generate_text(4, 9),
    ]
    first, second = split_into_chunks(pa.array(texts), 256)
    assert [b"".join(chunks).decode() for chunks in (first, second)] == texts
    assert len(first) > 20 and set(first[2:-1]) <= set(second)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    tokenizer_json = Path(default_tokenizer()).with_name(name).read_text("utf-8")
    codec = Codec(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=60, deadline=None)
    @given(st.randoms(use_true_random=True), st.integers(0, 1500))
    def assert_matches_tokenizer(rng, length):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=length)),
            generate_text(length, length),
        ]
        ids = unpack_ids(
            pa.array(encode_chunked(split_into_chunks(pa.array(texts), 64), {}, codec))
        )
        assert ids.to_pylist() == [ids_of(tokenizer, text) for text in texts]
        assert codec.decode(ids).to_pylist() == tokenizer.decode_batch(
            ids.to_pylist(), skip_special_tokens=False
        )

    assert_matches_tokenizer()


def test_chunked_encoding_differs_without_boundary_repair(tokenizer):
    (chunks,) = split_into_chunks(pa.array([generate_text(1, 500)]), 64)
    unrepaired_ids = [
        token for chunk in chunks for token in ids_of(tokenizer, chunk.decode())
    ]
    assert unrepaired_ids != ids_of(tokenizer, generate_text(1, 500))


def test_encodes_and_decodes_edge_cases_and_shared_passages(
    spark, tokenizer, as_on_a_cluster
):
    rows = EDGE_CASE_ROWS + [
        (100 + n, f"{generate_text(100 + n, 50)} {generate_text(99, 900)}", "a")
        for n in range(5)
    ]
    encoded_df = encode_documents(documents(spark, rows), chunk_bytes=128).cache()
    assert to_sorted_tuples(encoded_df["doc_id", "ids"]) == to_sorted_tuples(
        (doc_id, ids_of(tokenizer, text)) for doc_id, text, _ in rows
    )
    reused_counts = dict(to_sorted_tuples(encoded_df["doc_id", "reused_chunks"]))
    assert reused_counts[-5] == 0 and all(reused_counts[100 + n] > 10 for n in range(5))
    assert to_sorted_tuples(decode_documents(encoded_df)) == to_sorted_tuples(
        (doc_id, tokenizer.decode(ids_of(tokenizer, text), skip_special_tokens=False))
        for doc_id, text, _ in rows
    )


@pytest.mark.parametrize("tasks", [1, 2])
def test_shuffles_only_cross_partition_duplicates(spark, tokenizer, tasks):
    text = generate_text(1, 900)
    duplicates_df = spark.range(2, numPartitions=tasks).selectExpr(
        "id AS doc_id", f"'{text}' AS text"
    )
    rows = encode_documents(duplicates_df, chunk_bytes=128).collect()
    assert [(row.ids, row.reused_chunks > 0) for row in rows] == [
        (ids_of(tokenizer, text), tasks > 1)
    ] * 2


def test_duplicates_within_task_are_encoded_once():
    codec = Mock(wraps=Codec(Path(default_tokenizer()).read_text("utf-8")))

    def get_encoder_inputs(num_copies):
        codec.reset_mock()
        encode_chunked(
            split_into_chunks(pa.array([generate_text(1, 900)] * num_copies), 128),
            {},
            codec,
        )
        return sorted(
            segment
            for call in codec.encode_bytes.call_args_list
            for segment in call.args[0]
        )

    assert get_encoder_inputs(5) == get_encoder_inputs(1) != []


def test_shuffle_separates_python_stages(spark, capsys):
    encode_documents(
        documents(
            spark,
            [
                (n, f"{generate_text(n, 50)} {generate_text(99, 900)}", "a")
                for n in range(3)
            ],
        )
    ).explain()
    plan_between_udfs = (
        capsys.readouterr()
        .out.partition("MapInArrow encode_with_reuse")[2]
        .partition("MapInArrow")[0]
    )
    assert "Exchange hashpartitioning" in plan_between_udfs


def test_word_cache_eviction_does_not_change_encoding(tokenizer, monkeypatch):
    monkeypatch.setattr("flagpost.llm.tokenizing.REMEMBERED_BYTES", 20_000)
    codec = Codec(Path(default_tokenizer()).read_text("utf-8"))
    for text in [generate_text(seed % 7, 300) for seed in range(20)]:
        assert unpack_ids(codec.encode(pa.array([text]))).to_pylist() == [
            ids_of(tokenizer, text)
        ]


def test_empty_input_and_null_ids(spark):
    assert encode_documents(documents(spark, []), decode=True).count() == 0
    assert to_sorted_tuples(
        decode_documents(
            spark.createDataFrame([(1, None)], "doc_id long, ids array<int>")
        )
    ) == [(1, "")]


def test_plan_checksums_match_reference_tokenizer(
    spark, tokenizer, sample_dir, sample_rows
):
    def compute_checksums(text):
        ids = ids_of(tokenizer, text)
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    result_df = plans.bpe_round_trip(spark, sample_dir)
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (doc_id, *compute_checksums(text)) for doc_id, text, _ in sample_rows
    )
