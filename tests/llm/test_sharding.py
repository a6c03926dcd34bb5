import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from flagpost.llm import plans
from flagpost.llm.sharding import Shuffle, assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples, documents


@pytest.mark.parametrize("rows", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_shuffle_is_invertible_permutation(rows):
    shuffle = Shuffle(rows, shards=7, seed=3)
    indices = np.arange(rows)
    assert sorted(shuffle.position(indices)) == list(indices)
    assert (shuffle.row_at(*shuffle.locate(indices)) == indices).all()
    with pytest.raises(IndexError):
        shuffle.position([rows])


def test_shuffle_randomizes_order_without_lookup_table():
    indices = np.arange(10_000)
    first, second = (Shuffle(10_000, 4, seed).position(indices) for seed in (0, 1))
    assert np.abs(np.corrcoef([indices, first, second]) - np.eye(3)).max() < 0.05
    large_shuffle = Shuffle(10**13, 1000)
    assert large_shuffle.row_at(*large_shuffle.locate([10**13 - 1])) == [10**13 - 1]


def test_shard_assignment_follows_row_number_regardless_of_partitioning(
    spark, as_on_a_cluster
):
    shards, slots = Shuffle(300, 7).locate(np.arange(300))
    expected = to_sorted_tuples(zip(range(0, 900, 3), shards.tolist(), slots.tolist()))
    df = documents(spark, [(3 * i, "same", "a") for i in range(300)])
    for input_df in (df, df.repartition(3)):
        assert (
            to_sorted_tuples(assign_shards(input_df, 7)["doc_id", "shard", "slot"])
            == expected
        )


def test_writes_all_edge_case_rows_in_slot_order(spark, out, as_on_a_cluster):
    rows = EDGE_CASE_ROWS * 3
    written_df = write_shards(documents(spark, rows), out, shards=4)
    assert to_sorted_tuples(written_df["doc_id", "text", "source"]) == to_sorted_tuples(
        rows
    )
    for shard in range(4):
        files = sorted(Path(out, f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(rows[shard::4])))


def test_empty_input(spark, out):
    assert write_shards(documents(spark, []), out, shards=4).count() == 0


def test_plan_round_trips_all_texts(spark, sample_dir, sample_rows):
    result_df = plans.shuffled_shards(spark, sample_dir)
    texts = [(doc_id, (text or "").encode()) for doc_id, text, _ in sample_rows]
    assert to_sorted_tuples(
        result_df["doc_id", "size", "text_crc32"]
    ) == to_sorted_tuples(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts
    )
    assert to_sorted_tuples(result_df["slot", "shard"]) == to_sorted_tuples(
        divmod(position, 24) for position in range(len(texts))
    )
