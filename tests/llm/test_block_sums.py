from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from flagpost.llm.block_sums import (
    PARTS_SCHEMA,
    KeySums,
    for_each_block,
    pack,
    build_parts_table,
    unpack,
)
from tests.llm.corpus import to_sorted_tuples


@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_pack_unpack_round_trip(row):
    assert unpack(pack([row, row[::-1]])).tolist() == [row, row[::-1]]


@pytest.mark.parametrize("fan_out", [3, 256])
def test_each_block_receives_global_sums_for_its_keys(spark, monkeypatch, fan_out):
    monkeypatch.setattr("flagpost.llm.block_sums.FAN_OUT", fan_out)
    rng = np.random.default_rng(0)
    key_pool = np.append(rng.integers(-(2**63), 2**63, 200), [-(2**63), 2**63 - 1])
    keys_by_block = {
        block: np.unique(rng.choice(key_pool, 8 * abs(block)))
        for block in range(-5, 15)
    }
    parts_table = build_parts_table(
        (block, "own", 0, [block_keys, np.full(len(block_keys), block)])
        for block, block_keys in keys_by_block.items()
    )
    expected = Counter()
    for block, block_keys in keys_by_block.items():
        expected.update(dict.fromkeys(block_keys.tolist(), block))

    def finalize_sums(keys, sums):
        return [keys, *sums], {"keys": len(keys)}

    def to_arrow_table(block, parts):
        return pa.table(
            [np.full(parts["sums"].shape[1], block), *parts["sums"]],
            ["block", "key", "sum", "owned"],
        )

    sums = KeySums(
        [spark.createDataFrame(parts_table, PARTS_SCHEMA)],
        "sums",
        len(keys_by_block),
        lambda parts: parts["own"],
        finalize_sums,
    )
    actual = for_each_block(
        [sums.rows], to_arrow_table, "block long, key long, sum long, owned long"
    ).collect()
    assert to_sorted_tuples(row[:3] for row in actual) == to_sorted_tuples(
        (block_id, key, expected[key])
        for block_id in keys_by_block
        for key in keys_by_block[block_id].tolist()
    )
    assert sorted(row.key for row in actual if row.owned) == sorted(expected)
    assert sums.totals() == {"keys": len(expected)}
    assert (
        max(row["count"] for row in sums.rows.groupBy("block").count().collect())
        <= fan_out
    )
