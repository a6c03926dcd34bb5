import gc
import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from flagpost.session import (
    CHECKPOINT_SETTING,
    checkpoint_dataframe,
    scratch_folder,
    shared_folder,
    written,
)
from tests.support import settings


def mock_session_without_shared_dir(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context), checkpoint_dirs


def test_intermediate_results_use_configured_checkpoint_dir(spark, out):
    shared_folder(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {CHECKPOINT_SETTING: out}):
            assert scratch_folder(spark, "a").startswith(f"{out}/")
            assert all(
                f"{out}/" in path for path in written(spark.range(3)).inputFiles()
            )


def test_checkpoint_is_deleted_after_garbage_collection(spark):
    shared_folder(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_paths = set(checkpoint_dir.iterdir())
    df = checkpoint_dataframe(spark.range(3))
    (checkpoint_path,) = set(checkpoint_dir.iterdir()) - existing_paths
    del df
    deadline = time.monotonic() + 30
    while checkpoint_path.exists() and time.monotonic() < deadline:
        gc.collect()
        spark._jvm.System.gc()
        time.sleep(0.5)
    assert not checkpoint_path.exists()


def test_local_session_falls_back_to_temp_dir():
    spark, checkpoint_dirs = mock_session_without_shared_dir("local[2]")
    assert [shared_folder(spark)] == checkpoint_dirs


@pytest.mark.parametrize("master", ["yarn", "spark://cluster.example:7077"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(mock_session_without_shared_dir(master)[0])
