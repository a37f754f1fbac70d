from __future__ import annotations

from types import SimpleNamespace

import pytest

from roompulse.scratch import LoopState, materialize, release_scratch, shared_folder
from roompulse.storage import glob_first


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    checkpoint_dir = shared_folder(spark).removeprefix("file:")
    assert files and all(checkpoint_dir in file for file in files)


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_loop_state_keeps_only_latest_checkpoint(spark):
    state = LoopState()
    first_df, _ = state.save(spark.range(4))
    stale_files = first_df.inputFiles()
    second_df, metrics = state.save(
        first_df.selectExpr("id * 2 AS id"), total="sum(id)"
    )

    assert metrics == {"total": 12}
    assert second_df.count() == 4
    assert not any(glob_first(spark, file) for file in stale_files)


def test_release_scratch_preserves_unrelated_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("roompulse.scratch.shared_folder", lambda _: str(tmp_path))
    (tmp_path / "foreign").mkdir()
    materialize(spark.range(5))
    assert len(list(tmp_path.iterdir())) == 2

    release_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["foreign"]
