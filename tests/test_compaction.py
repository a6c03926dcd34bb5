import itertools
import shutil
from contextlib import suppress

import pytest

from flagpost.jobs import compaction
from flagpost.jobs.compaction import compact_results, daily_inventory
from flagpost.jobs.moderate import route_scored
from tests.rows import at, create_input_df, stored
from tests.support import (
    Crash,
    crash_at_commit,
    list_visible_parquet_files,
    collect_sorted_rows,
)


def add_batch(spark, root, batch_id, *days):
    """Write a batch with one hate record and two identical normal records per day."""
    rows = [
        stored(
            batch_id,
            timestamp=None if day is None else at(days=day, minutes=-1),
            service_score=score,
        )
        for day in days
        for score in (-1.0, 0.0, 0.0)
    ]
    return route_scored(create_input_df(spark, "video_comments", rows), root, batch_id)


def read_raw_parquet(spark, root):
    return [
        collect_sorted_rows(spark.read.parquet(f"{root}/{name}_comments").drop("batch"))
        for name in ("hate", "normal")
    ]


def test_only_days_with_new_records_are_rewritten(spark, out, as_on_a_cluster):
    add_batch(spark, out, 0, 1, 2, None)
    add_batch(spark, out, 1, 2, None)
    compact_results(spark, out)
    initial_files = list_visible_parquet_files(out)
    outputs = add_batch(spark, out, 2, 2, 3)
    rows_before = read_raw_parquet(spark, out)
    compact_results(spark, out)
    add_batch(spark, out, 2, 2, 3)

    assert read_raw_parquet(spark, out) == rows_before and len(rows_before[0]) == 7
    assert {
        file.parent.name for file in initial_files - list_visible_parquet_files(out)
    } == {"batch=2024-03-05"}
    hate_inventory_df = daily_inventory(outputs.tables).filter(
        "table_name = 'hate_comments'"
    )
    days = [at(days=day).date() for day in range(3)]
    assert collect_sorted_rows(hate_inventory_df, "day", "records", "files") == [
        (None, 2, 1),
        (days[0], 1, 1),
        (days[1], 3, 1),
        (days[2], 1, 1),
    ]
    compacted_files = list_visible_parquet_files(out)
    compact_results(spark, out)
    assert list_visible_parquet_files(out) == compacted_files


def test_large_partition_is_split_by_target_file_size(spark, out):
    rows = [stored(record_id, text=f"{record_id**9:x}") for record_id in range(3000)]
    route_scored(create_input_df(spark, "video_comments", rows).coalesce(1), out, 0)
    (original_file,) = list_visible_parquet_files(f"{out}/normal_comments")
    compact_results(spark, out, target_bytes=original_file.stat().st_size // 4 + 1)
    assert len(list_visible_parquet_files(f"{out}/normal_comments")) == 4
    assert spark.read.parquet(f"{out}/normal_comments/batch=2024-03-04").count() == 3000


def test_interrupted_compaction_can_be_retried(spark, tmp_path, out):
    add_batch(spark, out, 0, 1)
    compact_results(spark, out)
    add_batch(spark, out, 1, 1)
    rows_before = read_raw_parquet(spark, out)
    for num_commits in itertools.count():
        root = shutil.copytree(out, str(tmp_path / str(num_commits)))
        with suppress(Crash), crash_at_commit(num_commits):
            compact_results(spark, root)
            break
        compact_results(spark, root)
        assert read_raw_parquet(spark, root) == rows_before
        assert (
            len(
                list_visible_parquet_files(f"{root}/hate_comments")
                | list_visible_parquet_files(f"{root}/normal_comments")
            )
            == 2
        )
    assert num_commits == 10


def test_row_count_mismatch_preserves_original_files(spark, out, monkeypatch):
    add_batch(spark, out, 0, 1, 2)
    files_before = list_visible_parquet_files(out)
    original_in_files = compaction._in_files
    monkeypatch.setattr(
        compaction, "_in_files", lambda *args: original_in_files(*args).limit(1)
    )
    with pytest.raises(OSError, match="nothing was replaced"):
        compact_results(spark, out)
    assert list_visible_parquet_files(out) == files_before
