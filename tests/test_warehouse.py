"""Test that stored tables commit atomically and never delete data files."""

from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from lanewise.functions.literals import create_small_df
from lanewise.sources.scratch import cut_lineage, new_scratch_path, get_checkpoint_dir
from lanewise.sources.warehouse import StoredTable
from tests.comparing import rows
from tests.sessions import stopped_before_commit


@pytest.fixture
def frame(spark):
    return lambda *records: create_small_df(
        spark, records, "id long, label string"
    ).coalesce(1)


def test_overwrite_preserves_snapshot_for_existing_readers(warehouse, frame):
    old_df = warehouse.publish("t", frame((1, "2024-01-01")), partition_by=["label"])
    new_df = warehouse.publish("t", frame((2, "b")))
    assert (rows(old_df), rows(new_df)) == ([(1, "2024-01-01")], [(2, "b")])
    (unused_folder,) = warehouse.table("t").unused_folders()
    assert all(unused_folder in path for path in old_df.inputFiles())


def test_uncommitted_write_is_not_visible(warehouse, frame):
    with stopped_before_commit("t"):
        warehouse.publish("t", frame((1, "a")))
    with pytest.raises(FileNotFoundError):
        warehouse.read("t")
    warehouse.publish("t", frame((2, "b")))
    with stopped_before_commit("t"):
        warehouse.table("t").append(frame((3, "c")), notes={"batch": 1})
    assert rows(warehouse.read("t")) == [(2, "b")] and not warehouse.table("t").notes


def test_concurrent_writer_is_rejected(warehouse, frame):
    first_writer = warehouse.table("t")
    second_writer = warehouse.table("t")
    first_writer.replace(frame((1, "a")))
    with pytest.raises(FileExistsError):
        second_writer.replace(frame((2, "b")))
    assert rows(warehouse.read("t")) == [(1, "a")]


def test_upserts_and_deletes_behave_like_a_dictionary(spark, tmp_path, frame):
    rng, expected = random.Random(1), {key: "start" for key in range(1000)}
    StoredTable(spark, str(tmp_path)).replace(frame(*expected.items()))
    for step in range(12):
        keys = rng.sample(range(994, 1006), 6)
        upserts, deletes = {
            key: rng.choice([None, str(step)]) for key in keys[:4]
        }, keys[4:]
        table = StoredTable(spark, str(tmp_path), max_folders=3)
        table.upsert(
            frame(*upserts.items()), ["id"], frame(*[(key, None) for key in deletes])
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deletes
        }
        assert sorted(rows(table.read())) == sorted(expected.items())
        assert len({Path(path).parent for path in table.read().inputFiles()}) <= 3


def test_small_appends_are_compacted_without_rewriting_large_base_files(
    spark, tmp_path, frame
):
    table = StoredTable(spark, str(tmp_path), max_folders=3)
    table.append(frame(*[(key, "a") for key in range(20_000)]), partition_by=["label"])
    base_files = set(table.read().inputFiles())
    for key in range(5):
        table.append(frame((-1 - key, "b")))
    files = set(table.read().inputFiles())
    assert base_files < files and len(files) <= 3
    assert sorted(rows(table.read().groupBy("label").count())) == [
        ("a", 20_000),
        ("b", 5),
    ]


def test_scratch_files_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    checkpointed_df = cut_lineage(spark.range(3))
    assert new_scratch_path(spark).startswith(checkpoint_dir)
    assert list(Path(checkpoint_dir).glob("*/rdd-*")) and checkpointed_df.count() == 3


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
