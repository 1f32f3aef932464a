"""Test state tables, data layers and the shared directory across reruns and failures."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from fleetpulse.schemas import LONG, TEXT, make_schema
from fleetpulse.sinks import state
from fleetpulse.sinks.documents import document_root, write_documents
from fleetpulse.sinks.files import whole_file
from fleetpulse.sinks.state import KeyedTable, superseded
from fleetpulse.workspace import resolve_output_dir, get_checkpoint_dir
from tests.builders import (
    list_data_files,
    read_published_documents,
    collect_sorted_rows,
)
from tests.comparison import get_physical_plan

KEY_VALUE_SCHEMA = make_schema(key=LONG, value=TEXT)


@pytest.fixture
def table(spark, out):
    return KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"], max_changes=2)


@pytest.fixture
def pairs(spark):
    return lambda values: spark.createDataFrame(list(values.items()), KEY_VALUE_SCHEMA)


def test_upserts_replace_by_key_across_compactions(table, pairs, out):
    assert table.read().collect() == []
    for step in range(5):
        table.upsert(pairs({None: str(step), step: "new"}))
    assert dict(collect_sorted_rows(table.read())) == {
        None: "4",
        **dict.fromkeys(range(5), "new"),
    }
    assert dict(collect_sorted_rows(table.read(before=4))) == {
        None: "3",
        **dict.fromkeys(range(4), "new"),
    }


def test_small_upserts_preserve_base_files_and_keep_version_count_bounded(
    spark, pairs, out
):
    table = KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"], max_changes=4)
    table.replace(pairs(dict.fromkeys(range(100), "old")))
    base_files = list_data_files(out)
    table.revise(table.read().filter("key = 1"), pairs({}))
    for batch in range(50):
        table.upsert(
            spark.range(1, numPartitions=1).select(
                F.col("id").alias("key"), F.lit(batch).alias("value")
            )
        )
        assert len(list(Path(out).iterdir())) <= 6
    assert base_files <= list_data_files(out) and dict(
        collect_sorted_rows(table.read())
    ) == {0: "49", **dict.fromkeys(range(2, 100), "old")}


def test_changes_as_large_as_the_table_trigger_compaction(
    spark, table, pairs, out, monkeypatch
):
    monkeypatch.setattr(state, "SMALL_VERSION_BYTES", 0)
    for step in range(4):
        table.revise(table.read(), pairs({step: "only"}))
    assert collect_sorted_rows(
        spark.read.parquet(*table.read().inputFiles()), "key"
    ) == [(3,)]


def test_superseded_versions_from_earlier_runs_are_listed_but_not_deleted(
    spark, pairs, out
):
    for run in range(4):
        KeyedTable(spark, out, KEY_VALUE_SCHEMA, ["key"]).replace(pairs({1: str(run)}))
    assert (
        superseded(spark, out) == sorted(map(str, Path(out).iterdir()))[:2]
        and len(list(Path(out).iterdir())) == 4
    )


def test_revise_writes_only_changed_rows(spark, table, pairs, out):
    table.replace(pairs({1: "same", 2: "old", 3: "gone", 4: "elsewhere"}))
    table.revise(
        table.read().filter("key < 4"), pairs({1: "same", 2: None, 5: "added"})
    )
    assert dict(collect_sorted_rows(table.read())) == {
        1: "same",
        2: None,
        4: "elsewhere",
        5: "added",
    }
    assert collect_sorted_rows(spark.read.parquet(f"{out}/*-changes-*"), "key") == [
        (2,),
        (3,),
        (5,),
    ]


def test_key_filter_is_pushed_down_to_every_version(table, pairs):
    for value in ("old", "new"):
        table.upsert(pairs({1: value, 9: value}))
    filtered_df = table.read().filter("key > 5")
    assert "GreaterThan(key,5)" in get_physical_plan(
        filtered_df
    ) and collect_sorted_rows(filtered_df) == [(9, "new")]


def test_committed_version_is_not_rewritten(table, pairs):
    table.upsert(pairs({1: "first"}), version=0)
    table.upsert(pairs({1: "again"}), version=0)
    assert collect_sorted_rows(table.read()) == [(1, "first")]


def test_failed_write_preserves_previous_state(table, pairs, out):
    table.replace(pairs({1: "safe"}))
    with pytest.raises(Exception, match="stopped"):
        table.replace(pairs({1: "x"}).withColumn("value", F.raise_error("stopped")))
    # Simulate a run killed mid-commit, which leaves data files without a _SUCCESS marker.
    pairs({1: "partial"}).write.parquet(f"{out}/000000000001-full-killed")
    Path(out, "000000000001-full-killed", "_SUCCESS").unlink()
    assert collect_sorted_rows(table.read()) == [(1, "safe")]
    table.upsert(pairs({2: "later"}))
    assert collect_sorted_rows(table.read()) == [(1, "safe"), (2, "later")]


def test_corrupt_state_raises_instead_of_reading_as_empty(table, pairs, out):
    table.replace(pairs({1: "a"}))
    for name in list_data_files(out):
        # Deliberately corrupt the file.
        Path(out, name).write_text("no longer Parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()


def test_documents_are_assembled_from_nested_fragments_with_special_characters(
    spark, out
):
    special_chars = 'a "b"\\\n\x01\x02é{'
    df = spark.createDataFrame(
        [(1, special_chars, 10), (1, special_chars, -2), (2, "x", None)],
        "owner int, name string, n int",
    )
    root = document_root("of {owner}/all.json")
    owners_df = df.select("owner").distinct()
    nested_fragment = (
        root.object("names").object(F.col("name")).list("numbers").holding(df, "n", "n")
    )
    fragments = [
        nested_fragment,
        root.list("empty").holding(df),
        root.holding(owners_df, F.struct("owner")),
    ]
    assert collect_sorted_rows(write_documents(fragments, f"{out} x"), "address") == [
        ("of 1/all.json",),
        ("of 2/all.json",),
    ]
    assert list(read_published_documents(f"{out} x").values()) == [
        {"owner": 1, "empty": [], "names": {special_chars: {"numbers": [-2, 10]}}},
        {"owner": 2, "empty": [], "names": {"x": {"numbers": [None]}}},
    ]


def test_interrupted_write_preserves_existing_file_and_leaves_no_partial_output(
    tmp_path,
):
    (tmp_path / "report.json").write_text("{}")
    with pytest.raises(InterruptedError), whole_file(
        f"file://{tmp_path}/report.json"
    ) as file:
        file.write(b"[" * 100_000)
        raise InterruptedError
    assert [path.read_text() for path in tmp_path.iterdir()] == ["{}"]


def _mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_output_dir_resolves_under_configured_checkpoint_dir():
    assert resolve_output_dir(
        _mock_session("yarn", "hdfs:///shared/"), "job"
    ).startswith("hdfs:///shared/job-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(_mock_session(master, None))
