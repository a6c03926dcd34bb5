import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagpost.llm import plans
from flagpost.llm.addressable_codes import TokenFile, encode_file
from flagpost.llm.token_files import TokenStream
from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples, documents


def encode_token_file(tokens) -> bytes:
    return encode_file(
        pa.array([7]), np.array([0, len(tokens)]), np.array(tokens, np.uint32)
    )


@settings(deadline=None)
@given(
    st.sampled_from([1, 7, 511, 512, 513, 1024, 3000]),
    st.integers(1, 32),
    st.integers(0, 999),
)
def test_point_and_range_reads_return_original_tokens(count, bits, seed):
    rng = np.random.default_rng(seed)
    tokens = rng.integers(0, 2**bits, count) >> rng.integers(0, bits, count)
    token_file = TokenFile(pa.BufferReader(encode_token_file(tokens)))
    start, stop = sorted(rng.integers(0, count + 1, 2).tolist())
    assert token_file.tokens(0, len(token_file)).tolist() == tokens.tolist()
    assert token_file.tokens(start, stop).tolist() == tokens[start:stop].tolist()
    assert token_file[count - 1] == tokens[-1]
    for positions in (
        rng.integers(0, count, 2 * count),
        np.arange(0, count, 701),
        np.arange(0),
    ):
        assert token_file.take(positions).tolist() == tokens[positions].tolist()


class CountingReader(io.BytesIO):
    reads = delivered = 0

    def read(self, size):
        self.reads += 1
        self.delivered += size
        return super().read(size)


def test_take_coalesces_nearby_reads_and_skips_large_gaps():
    data = encode_token_file(np.arange(1_000_000))
    rng = np.random.default_rng(0)
    dense_reader = CountingReader(data)
    sparse_reader = CountingReader(data)
    for reader, positions in (
        (dense_reader, rng.integers(0, 1_000_000, 10_000)),
        (sparse_reader, np.arange(5, 10**6, 10**5)),
    ):
        assert (
            TokenFile(pa.PythonFile(reader, "r")).take(positions).tolist()
            == positions.tolist()
        )
    assert dense_reader.reads < 20 and sparse_reader.delivered < len(data) / 100


@pytest.mark.parametrize("position", [-1, 3])
def test_out_of_range_position_raises_index_error(position):
    with pytest.raises(IndexError):
        TokenFile(pa.BufferReader(encode_token_file([1, 2, 3]))).take([0, position])


def test_point_lookup_reads_few_bytes_and_small_ids_encode_compactly():
    reader = CountingReader(encode_token_file(np.arange(1_000_000)))
    assert TokenFile(pa.PythonFile(reader, "r"))[987_654] == 987_654
    assert reader.delivered < 400
    assert len(encode_token_file([3] * 99_999 + [2**32 - 1])) < 115_000


def test_edge_case_rows_form_contiguous_stream_in_doc_id_order(
    spark, tokenizer, tmp_path, as_on_a_cluster
):
    stream = TokenStream(spark, str(tmp_path / "a folder"))
    stream.write(documents(spark, EDGE_CASE_ROWS), end_id=1, file_tokens=200)
    rows = stream.documents().orderBy("start").collect()
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert to_sorted_tuples((row.doc_id, row.ids) for row in rows) == to_sorted_tuples(
        expected
    )
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in expected), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )

    tokens = [token for row in rows for token in row.ids]
    positions = [*range(0, len(tokens), 997), len(tokens) - 1, 0]
    positions_df = spark.createDataFrame(
        [(position,) for position in [*positions, -1, len(tokens), None]],
        "position long",
    )
    assert to_sorted_tuples(stream.tokens_at(positions_df)) == to_sorted_tuples(
        (position, tokens[position]) for position in positions
    )
    with pytest.raises(FileExistsError):
        stream.write(documents(spark, []), end_id=1)


def test_empty_input(spark, out):
    TokenStream(spark, out).write(documents(spark, []), end_id=1)
    assert TokenStream(spark, out).documents().count() == 0


def test_plan_token_ids_match_reference_tokenizer(
    spark, tokenizer, sample_dir, sample_rows
):
    expected, start = [], 0
    for doc_id, text, _ in sorted(sample_rows):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_sorted_tuples(plans.token_stream(spark, sample_dir)) == to_sorted_tuples(
        expected
    )
