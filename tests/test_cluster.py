import time

import pytest

from genetally.cluster import (
    collect_bounded,
    run_concurrently,
    materialize,
    new_scratch_path,
    temporary_scratch,
)
from genetally.errors import SharedFolderError, SizeLimitError
from tests.support import get_file_mtimes, create_session_with_settings


def create_session_with_checkpoint_dir(spark, checkpoint_dir: str):
    return create_session_with_settings(
        spark,
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": checkpoint_dir,
        },
    )


@pytest.fixture
def with_shared_folder(spark, tmp_path):
    return create_session_with_checkpoint_dir(spark, str(tmp_path))


def test_scratch_tables_are_written_to_session_checkpoint_dir(
    with_shared_folder, tmp_path
):
    materialized_df = materialize(with_shared_folder.range(5), "numbers")
    assert materialized_df.count() == 5
    assert all(
        file.startswith(tmp_path.as_uri()) for file in materialized_df.inputFiles()
    )


def test_new_scratch_path_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(SharedFolderError):
        new_scratch_path(create_session_with_checkpoint_dir(spark, ""), "numbers")


def test_temporary_scratch_cleans_up_only_its_own_tables(with_shared_folder, tmp_path):
    df = with_shared_folder.range(5)
    materialize(df, "lasting")
    mtimes_before = get_file_mtimes(tmp_path)
    with temporary_scratch(with_shared_folder):
        run_concurrently(with_shared_folder, lambda: materialize(df, "passing"))
        assert get_file_mtimes(tmp_path) != mtimes_before
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(SizeLimitError, match="at most 3 numbers"):
        collect_bounded(spark.range(4), 3, "numbers")


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    completed = []

    def slow_job() -> None:
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_job)
    assert completed
