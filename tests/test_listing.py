"""Tests for distributed, breadth-first directory listing with bounded output batches."""

import errno
import os

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql.functions import col, spark_partition_id

from fluxloom.sources import filesystem
from fluxloom.sources.listing import list_children, size_files
from fluxloom.sources.manifests import list_folder


def touch(root, paths):
    for path in paths:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(path)


def test_subdirectory_listing_is_distributed_across_tasks(spark, tmp_path):
    paths = [
        f"{year}/{month}/{n}.csv"
        for year in range(4)
        for month in range(6)
        for n in range(3)
    ]
    touch(tmp_path, paths)
    entries_df = list_folder(spark, str(tmp_path), nested=True).entries
    assert sorted(entries_df.collect()) == [
        (path, path, 0, len(path)) for path in paths
    ]

    # Entries stay in the partition of the task that listed them.
    partition_counts = entries_df.groupBy(spark_partition_id()).count().collect()
    assert (
        len(partition_counts) >= 6
        and max(n for _, n in partition_counts) <= len(paths) / 3
    )


@pytest.mark.parametrize("is_mounted", [True, False])
def test_large_directory_is_listed_in_bounded_batches(
    tmp_path, monkeypatch, is_mounted
):
    if not is_mounted:
        subtree_fs = fs.SubTreeFileSystem(str(tmp_path.parent), fs.LocalFileSystem())
        monkeypatch.setattr(
            filesystem, "arrow_location", lambda _: (subtree_fs, tmp_path.name)
        )
    touch(tmp_path, [f"large/{n}" for n in range(248)] + ["large/below/a", "small/a"])
    directories = pa.record_batch({"path": ["large", "absent", "small"]})
    batches = list(list_children([directories], tmp_path.as_uri(), batch_rows=100))
    assert [len(batch) for batch in batches] == [100, 100, 50]
    children = {row["path"]: row for row in pa.Table.from_batches(batches).to_pylist()}
    assert [path for path, row in children.items() if row["is_folder"]] == [
        "large/below"
    ]
    assert children["small/a"]["n_bytes"] == 7


@pytest.mark.parametrize("nested", [False, True])
def test_listing_includes_only_data_files(spark, tmp_path, nested):
    always_listed = [("_a", "_a", 0), ("b", "b", 0), ("_a", "from-line-16/_a", 16)]
    nested_only = [
        (path, path, 0) for path in ("_parts/c", "d/e/f", "from-line-16/g/h")
    ]
    ignored_paths = [
        "d/_SUCCESS",
        "d/.f.crc",
        "d/_temporary/0/part",
        f".{'0' * 32}.part",
    ]
    touch(
        tmp_path, [path for _, path, _ in always_listed + nested_only] + ignored_paths
    )
    (tmp_path / "dangling").symlink_to(tmp_path / "absent")
    entries_df = list_folder(spark, str(tmp_path), nested).entries.drop("n_bytes")
    assert sorted(entries_df.collect()) == sorted(always_listed + nested_only * nested)


def test_flat_directory_size_lookups_are_distributed_across_tasks(spark, tmp_path):
    paths = [f"{n}.nc" for n in range(400)]
    touch(tmp_path, paths)
    manifest = list_folder(spark, str(tmp_path), sized_per_folder=40)
    assert sorted(manifest.entries.collect()) == sorted(
        (path, path, 0, len(path)) for path in paths
    )
    assert manifest.faults is None

    partition_counts = manifest.entries.groupBy(spark_partition_id()).count().collect()
    assert len(partition_counts) == 1 + 8 and max(n for _, n in partition_counts) <= 50


@pytest.mark.parametrize("sized_per_folder", [0, 2, 100])
def test_unreadable_entries_are_reported_as_faults(
    spark, tmp_path, caplog, sized_per_folder
):
    paths = ["a", "b", "c", "d/e", "d/f", "d/g/h", "é"]
    touch(tmp_path, paths)
    (tmp_path / "linked").symlink_to(tmp_path / "d/e")
    (tmp_path / "d/dangling").symlink_to(tmp_path / "absent")
    (tmp_path / "d/_marker").symlink_to(tmp_path / "absent")
    (tmp_path / "loop").symlink_to(tmp_path / "loop")
    (tmp_path / os.fsdecode(b"caf\xe9")).touch()
    os.mkfifo(tmp_path / "pipe")

    manifest = list_folder(spark, str(tmp_path), True, sized_per_folder)
    sizes = dict(manifest.entries.select("path", "n_bytes").collect())
    assert sizes == {path: len(path.encode()) for path in paths} | {"linked": 3}
    assert dict(manifest.faults.drop("src").collect()) == {
        "d/dangling": "missing",
        "loop": "link_loop",
        r"caf\xe9": "name_not_utf8",
        "pipe": "not_a_file",
    }
    assert manifest.where(col("src").startswith("d/")).faults.count() == 1
    assert "4 entries" in caplog.text


def test_symlink_cycles_do_not_produce_duplicates(spark, tmp_path):
    touch(tmp_path, ["raw/a", "raw/b/c", "elsewhere/d"])
    links = {
        "raw/same": "raw",
        "raw/b/up": "raw",
        "raw/out": "elsewhere",
        "elsewhere/in": "raw",
    }
    for link, target in links.items():
        (tmp_path / link).symlink_to(tmp_path / target)

    manifest = list_folder(spark, str(tmp_path / "raw"), nested=True)
    assert sorted(row.path for row in manifest.entries.collect()) == [
        "a",
        "b/c",
        "out/d",
    ]
    expected_faults = dict.fromkeys(["same", "b/up", "out/in"], "link_loop")
    assert dict(manifest.faults.drop("src").collect()) == expected_faults


def faults(listing_fn, root, paths):
    batches = listing_fn([pa.record_batch({"path": paths})], root.as_uri())
    return {row["path"]: row["fault"] for batch in batches for row in batch.to_pylist()}


def make_failing_stub(code):
    def raise_os_error(path):
        raise OSError(code, os.strerror(code))

    return raise_os_error


def test_file_deleted_before_size_lookup_is_reported_missing(tmp_path):
    touch(tmp_path, ["a"])
    assert faults(size_files, tmp_path, ["a", "b"]) == {"a": None, "b": "missing"}


def test_permission_denied_is_reported_for_entries_but_raised_for_root(
    tmp_path, monkeypatch
):
    touch(tmp_path, ["a", "b/c"])
    with monkeypatch.context() as patch:
        patch.setattr(os, "access", lambda path, mode: False)
        assert faults(list_children, tmp_path, [""]) == {"a": "forbidden", "b": None}
        patch.setattr(os, "scandir", make_failing_stub(errno.EACCES))
        assert faults(list_children, tmp_path, ["b"]) == {"b": "forbidden"}
        with pytest.raises(PermissionError):
            faults(list_children, tmp_path, [""])


def test_transient_error_fails_task_instead_of_skipping_file(tmp_path, monkeypatch):
    touch(tmp_path, ["a"])
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match=os.strerror(errno.EIO)
    ):
        patch.setattr(os, "stat", make_failing_stub(errno.EIO))
        faults(size_files, tmp_path, ["a"])
