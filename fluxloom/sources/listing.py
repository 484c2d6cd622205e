"""Executor-side functions for listing folders and looking up file sizes.

Remote stores return sizes with the listing. Mounted file systems return names in bulk but need one
``stat`` call per size, so the task listing a large folder defers most lookups to other tasks.

Permanently unreadable entries are returned with a ``fault`` reason. Any other error may be
transient, so it fails the task to trigger a retry.
"""

import errno
import os
import stat
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs

from fluxloom.sources import filesystem

DIR_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "n_bytes": pa.int64(),
        "fault": pa.string(),
    }
)
MAX_STAT_CALLS_PER_FOLDER = 5000

_ENTRIES_PER_BATCH = 10_000
_ERRNO_REASONS = {
    errno.ENOENT: "missing",
    errno.ENOTDIR: "missing",
    errno.ELOOP: "link_loop",
    errno.EACCES: "forbidden",
    errno.EPERM: "forbidden",
}


class _DirEntry(NamedTuple):
    path: str
    is_folder: bool = False
    n_bytes: int | None = None
    fault: str | None = None


def list_children(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    batch_rows: int = _ENTRIES_PER_BATCH,
    n_sized: int = MAX_STAT_CALLS_PER_FOLDER,
) -> Iterator[pa.RecordBatch]:
    """List the direct children of each folder ``path`` under ``uri``, in bounded batches.

    After the first ``n_sized`` entries of a mounted folder, regular files have a null ``n_bytes``.
    """
    arrow_fs, base_path = filesystem.arrow_location(uri)
    is_local = isinstance(arrow_fs, fs.LocalFileSystem)
    children = (
        child
        for folder in _iter_paths(batches)
        for child in (
            _scan_local_folder(base_path, folder, n_sized)
            if is_local
            else _list_remote_folder(arrow_fs, base_path, folder)
        )
    )
    return _to_record_batches(children, batch_rows)


def size_files(batches: Iterator[pa.RecordBatch], uri: str) -> Iterator[pa.RecordBatch]:
    """Look up the file sizes that ``list_children`` deferred."""
    _, base_path = filesystem.arrow_location(uri)
    return _to_record_batches(
        (_stat_path(base_path, path) for path in _iter_paths(batches)),
        _ENTRIES_PER_BATCH,
    )


def _iter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _to_record_batches(
    entries: Iterator[_DirEntry], batch_rows: int
) -> Iterator[pa.RecordBatch]:
    while rows := list(islice(entries, batch_rows)):
        yield pa.record_batch(list(zip(*rows)), DIR_ENTRY_SCHEMA)


def _join_path(*parts: str) -> str:
    return "/".join(filter(None, parts))


def _list_remote_folder(
    arrow_fs: fs.FileSystem, base_path: str, folder: str
) -> Iterator[_DirEntry]:
    """Yield the entries of a remote folder. Arrow loads the whole listing at once."""
    for child in arrow_fs.get_file_info(
        fs.FileSelector(_join_path(base_path, folder), allow_not_found=True)
    ):
        is_folder = child.type == fs.FileType.Directory
        yield _DirEntry(_join_path(folder, child.base_name), is_folder, child.size)


def _scan_local_folder(
    base_path: str, folder: str, n_sized: int
) -> Iterator[_DirEntry]:
    """Lazily list a mounted folder. A missing folder yields nothing; an unreadable root raises."""
    try:
        entries = os.scandir(_join_path(base_path, folder).encode())
    except (FileNotFoundError, NotADirectoryError):
        return
    except PermissionError:
        if not folder:
            raise
        yield _DirEntry(folder, fault="forbidden")
        return
    with entries:
        for index, entry in enumerate(entries):
            name = entry.name.decode(errors="backslashreplace")
            path = _join_path(folder, name)
            if name.encode() != entry.name:
                yield _DirEntry(path, fault="name_not_utf8")
            elif index >= n_sized and entry.is_file(follow_symlinks=False):
                yield _DirEntry(path)
            else:
                yield _stat_path(base_path, path)


def _stat_path(base_path: str, path: str) -> _DirEntry:
    full_path = _join_path(base_path, path).encode()
    try:
        stat_result = os.stat(full_path)
        if stat.S_ISDIR(stat_result.st_mode) and _is_symlink_cycle(
            base_path, path, stat_result
        ):
            return _DirEntry(path, fault="link_loop")
    except OSError as error:
        if error.errno not in _ERRNO_REASONS:
            raise
        return _DirEntry(path, fault=_ERRNO_REASONS[error.errno])
    if stat.S_ISDIR(stat_result.st_mode):
        return _DirEntry(path, is_folder=True)
    if not stat.S_ISREG(stat_result.st_mode):
        return _DirEntry(path, fault="not_a_file")
    if not os.access(full_path, os.R_OK):
        return _DirEntry(path, fault="forbidden")
    return _DirEntry(path, n_bytes=stat_result.st_size)


def _is_symlink_cycle(base_path: str, folder: str, stat_result: os.stat_result) -> bool:
    """Return whether ``folder`` resolves to one of its ancestors, which is already listed."""
    parts = folder.split("/")
    ancestors = (
        _join_path(base_path, *parts[:depth]).encode() for depth in range(len(parts))
    )
    return any(
        os.path.samestat(stat_result, os.stat(ancestor)) for ancestor in ancestors
    )
