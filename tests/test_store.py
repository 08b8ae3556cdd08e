from pathlib import Path

import pytest

from genetally.errors import IncompleteOutputError
from genetally.sources.store import OutputFolder, StoredTable
from tests.support import get_file_mtimes, collect_sorted_rows, create_df


def commit_version(output: OutputFolder, *chromosomes: str) -> str:
    with output.new_version(chromosomes) as version_dir:
        return version_dir


def test_overwriting_chromosome_leaves_others_unchanged(spark, tmp_path):
    def make_parts(*rows):
        return {"rows": spark.createDataFrame(list(rows), "chrom STRING, value INT")}

    table = StoredTable(spark, str(tmp_path))
    table.write(make_parts(("1", 10), ("2", 20), ("X", 30)), ["1", "2", "X"])
    mtimes_before = get_file_mtimes(tmp_path)
    table.write(make_parts(("2", 21)), ["2", "X"])
    assert collect_sorted_rows(
        StoredTable(spark, str(tmp_path)).read("rows", ["1", "2", "X"])
    ) == [("1", 10), ("2", 21)]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    with pytest.raises(IncompleteOutputError, match="without calls"):
        table.read("calls", ["1"])


def test_appended_rows_remain_visible_until_chromosome_is_overwritten(spark, tmp_path):
    def write_rows(values_by_chrom: dict[str, int], **options) -> None:
        table.write(
            {"rows": create_df(spark, values_by_chrom.items(), "chrom value")},
            list(values_by_chrom),
            **options,
        )

    table = StoredTable(spark, str(tmp_path))
    write_rows({"1": 10, "2": 20})
    write_rows({"1": 11, "2": 21}, appends=True)
    write_rows({"1": 12, "X": 30}, appends=True)
    write_rows({"2": 22})
    assert collect_sorted_rows(table.read("rows", ["1", "2", "X"]), "value") == [
        (10,),
        (11,),
        (12,),
        (22,),
        (30,),
    ]
    assert (
        collect_sorted_rows(table.read("rows", ["X"])) == [("X", 30)]
        and table.superseded() == []
    )


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    first_version = commit_version(output, "1")
    with pytest.raises(InterruptedError), output.new_version(["1", "2"]):
        raise InterruptedError
    assert output.location("1") == first_version and output.incomplete() == []
    assert output.pending(["1", "2"]) == ["2"]
    with pytest.raises(IncompleteOutputError, match="incomplete for: 2"):
        output.location("2")


def test_overwriting_upstream_invalidates_downstream_output(spark, tmp_path):
    upstream = OutputFolder(spark, f"{tmp_path}/variants")
    downstream = OutputFolder(spark, f"{tmp_path}/counts", upstream)
    commit_version(upstream, "1", "2")
    commit_version(downstream, "1", "2")
    assert downstream.pending(["1", "2"]) == []
    commit_version(upstream, "2")
    assert downstream.pending(["1", "2"]) == ["2"]
    assert downstream.pending(["1", "2"], overwrite=True) == ["1", "2"]


def test_cleanup_deletes_only_superseded_versions_from_current_run(spark, tmp_path):
    previous_run_version = commit_version(OutputFolder(spark, str(tmp_path)), "1")
    output = OutputFolder(spark, str(tmp_path))
    still_referenced, oldest, newer, current = commit_version(output, "1", "2"), *(
        commit_version(output, "1") for _ in range(3)
    )
    output.discard_own_superseded(keep=1)
    assert not Path(oldest).exists()
    assert all(
        Path(version_dir).exists()
        for version_dir in (previous_run_version, still_referenced, newer, current)
    )
    assert output.superseded() == [previous_run_version, newer]
