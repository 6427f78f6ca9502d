import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from tillstar.errors import ConfigurationError
from tillstar.runtime import (
    checkpoint,
    run_concurrently,
    scratch_folder,
    scratch_path,
    materialize_to_parquet,
)
from tillstar.sources import files


def test_scratch_paths_and_checkpoints_use_shared_dir(spark):
    checkpoint(spark.range(1))
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    shared_dir = files.qualify_path(
        spark, spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    )
    assert checkpoint_dir.startswith(shared_dir)
    assert any(
        name.startswith("rdd-") for name in files.list_names(spark, checkpoint_dir)
    )
    assert files.qualify_path(spark, scratch_path(spark, "trial")).startswith(
        shared_dir
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "trial")


def test_scratch_folder_is_removed_on_failure(spark):
    with pytest.raises(ZeroDivisionError), scratch_folder(spark, "trial") as folder:
        assert materialize_to_parquet(folder, spark.range(3)).count() == 3
        raise ZeroDivisionError
    assert not Path(folder.removeprefix("file:")).exists()


def test_run_concurrently_returns_results_in_input_order(spark):
    assert run_concurrently(spark, [lambda: time.sleep(0.05) or 1, lambda: 2]) == [1, 2]


def test_run_concurrently_waits_for_running_steps_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: time.sleep(0.1) or finished.append(True)]
        )
    assert finished
