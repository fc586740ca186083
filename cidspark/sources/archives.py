"""Zip archives: stream the report member of each archive as lines.

An archive is a path ending in lower-case ``.zip``.  Only the member named
exactly ``<archive stem>.CSV`` is read; directory entries and other members are
skipped.  Archives are opened on the executors with :mod:`zipfile`, one task
per group of archives, and the member is decompressed as a stream: lines leave
the task in bounded Arrow batches, so an archive is never unpacked to disk
and never held whole as text.

Two inputs are supported:

* a DataFrame shaped like a binary-file listing (``path``, ``content``), as
  ``spark.read.format("binaryFile")`` returns or as a landing table stores it;
* paths only (``path``): the task opens the file itself through
  :mod:`pyarrow.fs`, which avoids the 2 GiB limit of the ``content`` column.

:func:`list_archives` takes the second way where tasks can open the file system
(:data:`TASK_SCHEMES`) and the first one everywhere else, so archives are read from
every file system that Spark can read.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SCHEMA = "file_path string, line_no bigint, value string, source string, zip_error string"
MEMBER_SCHEMA = "path string, is_zip boolean, status string, member string, n_skipped int"

_BATCH_LINES = 8192


def member_name(path: str) -> str:
    """Name of the member read from the archive at ``path``."""
    base = posixpath.basename(path)
    return base[: -len(".zip")] + ".CSV"


# File systems that pyarrow.fs connects to.
TASK_SCHEMES = ("abfs", "abfss", "file", "gcs", "gs", "hdfs", "s3", "viewfs")


def opened_by_tasks(spark: SparkSession, paths: list[str]) -> bool:
    """Whether Python tasks can open all these paths; a path without a scheme is on Spark's default file system."""
    conf = spark._jsc.hadoopConfiguration()
    default = spark._jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(conf).getScheme()
    found = (re.match(r"([a-zA-Z][a-zA-Z0-9+.-]*):", path) for path in paths)
    return all((scheme[1] if scheme else default) in TASK_SCHEMES for scheme in found)


def open_file(path: str):
    if "://" not in path:
        return open(path, "rb")
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _open_bytes(content, path: str):
    return open_file(path) if content is None else io.BytesIO(content)


def _open_member(zf: zipfile.ZipFile, name: str):
    try:
        return zf.open(name)
    except RuntimeError as exc:
        # Encrypted, or compressed in a way that zipfile lacks.
        raise zipfile.BadZipFile(str(exc)) from exc


def _member_status(path: str, content) -> tuple[str, str | None, int | None]:
    # Opened outside the check: a storage error must stop the job, not pass for a damaged archive.
    opened = _open_bytes(content, path)
    try:
        with zipfile.ZipFile(opened) as zf:
            infos = zf.infolist()
    except (zipfile.BadZipFile, EOFError, ValueError):
        return "unreadable", None, None
    wanted = member_name(path)
    matches = [i for i in infos if i.filename == wanted]
    if not matches:
        return "no_member", None, len(infos)
    return "read", wanted, len(infos) - 1


def _iter_member_lines(path: str, content, first_only: bool = False) -> Iterator[tuple[int, str]]:
    with zipfile.ZipFile(_open_bytes(content, path)) as zf:
        if not first_only:
            # The checksum is known only at the end, so the member is read once before its first line leaves.
            with _open_member(zf, member_name(path)) as member:
                while member.read(1 << 20):
                    pass
        with _open_member(zf, member_name(path)) as member:
            for n, raw in enumerate(islice(member, 1 if first_only else None), start=1):
                if raw.endswith(b"\n"):
                    raw = raw[:-1]
                if raw.endswith(b"\r"):
                    raw = raw[:-1]
                yield n, raw.decode("utf-8", errors="replace")


def _lines_batches(batches: Iterator[pa.RecordBatch], strict: bool, first_only: bool = False) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [
            ("file_path", pa.string()),
            ("line_no", pa.int64()),
            ("value", pa.string()),
            ("source", pa.string()),
            ("zip_error", pa.string()),
        ]
    )

    def emit(paths, nos, values, errors):
        return pa.RecordBatch.from_arrays(
            [
                pa.array(paths, pa.string()),
                pa.array(nos, pa.int64()),
                pa.array(values, pa.string()),
                pa.array(["zip"] * len(paths), pa.string()),
                pa.array(errors, pa.string()),
            ],
            schema=schema,
        )

    for batch in batches:
        cols = batch.to_pydict()
        contents = cols.get("content", [None] * batch.num_rows)
        for path, content in zip(cols["path"], contents):
            status, _, _ = _member_status(path, content)
            if status != "read":
                if strict:
                    raise ValueError(f"archive {path}: {status.replace('_', ' ')}")
                # One marker row so that callers can quarantine the archive.
                yield emit([path], [None], [None], [status])
                continue
            paths, nos, values = [], [], []
            try:
                for n, text in _iter_member_lines(path, content, first_only):
                    paths.append(path)
                    nos.append(n)
                    values.append(text)
                    if len(paths) >= _BATCH_LINES:
                        yield emit(paths, nos, values, [None] * len(paths))
                        paths, nos, values = [], [], []
            except (zipfile.BadZipFile, zlib.error, EOFError, ValueError) as exc:
                if strict:
                    raise ValueError(f"archive {path}: unreadable member ({exc})") from exc
                # A member that breaks part-way is dropped whole, never half-read.
                yield emit([path], [None], [None], ["unreadable"])
                continue
            if paths:
                yield emit(paths, nos, values, [None] * len(paths))


def _status_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cols = batch.to_pydict()
        contents = cols.get("content", [None] * batch.num_rows)
        out = {"path": [], "is_zip": [], "status": [], "member": [], "n_skipped": []}
        for path, content in zip(cols["path"], contents):
            is_zip = path.endswith(".zip")
            if not is_zip:
                status, member, skipped = "not_zip", None, None
            else:
                status, member, skipped = _member_status(path, content)
            out["path"].append(path)
            out["is_zip"].append(is_zip)
            out["status"].append(status)
            out["member"].append(member)
            out["n_skipped"].append(skipped)
        yield pa.RecordBatch.from_pydict(
            out,
            schema=pa.schema(
                [
                    ("path", pa.string()),
                    ("is_zip", pa.bool_()),
                    ("status", pa.string()),
                    ("member", pa.string()),
                    ("n_skipped", pa.int32()),
                ]
            ),
        )


def _archive_input(archives: DataFrame) -> DataFrame:
    cols = ["path", "content"] if "content" in archives.columns else ["path"]
    return archives.select(*cols)


def archive_lines(archives: DataFrame, mode: str = "strict", first_only: bool = False) -> DataFrame:
    """Lines of the report member of every archive in ``archives``.

    ``archives`` has a ``path`` column and optionally ``content`` (the archive
    bytes).  Paths not ending in lower-case ``.zip`` are not read.  Returns
    ``file_path`` (the archive path), ``line_no`` (1-based inside the member),
    ``value``, ``source = 'zip'`` and ``zip_error``.  Under ``mode="drop"`` an
    archive that cannot be read gives a single row with ``line_no`` and
    ``value`` NULL and ``zip_error`` set, which :func:`good_lines` removes;
    under ``mode="strict"`` it raises.  With ``first_only`` members are inflated
    no further than their first line, so damage after it goes unnoticed.
    """
    strict = _check_mode(mode)
    zips = _archive_input(archives).where(F.col("path").endswith(".zip"))
    return zips.mapInArrow(lambda it: _lines_batches(it, strict, first_only), LINE_SCHEMA)


def archive_members(archives: DataFrame) -> DataFrame:
    """One row per archive: whether it is a zip, its status and member."""
    return _archive_input(archives).mapInArrow(_status_batches, MEMBER_SCHEMA)


def list_archives(spark: SparkSession, path: str | list[str], by_tasks: bool | None = None) -> DataFrame:
    """Binary-file listing of the ``.zip`` files of ``path`` (files, directories or globs).

    With ``by_tasks`` there is no ``content`` column: Spark loads no archive bytes, and tasks
    open each archive themselves.  Without it Spark's file source loads the bytes, at most
    2 GiB an archive.  The default follows the file system.
    """
    paths = [path] if isinstance(path, str) else list(path)
    by_tasks = opened_by_tasks(spark, paths) if by_tasks is None else by_tasks
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(paths)
    columns = ["path", "length", "modificationTime"] + ([] if by_tasks else ["content"])
    return listed.select(*columns).withColumn("path", F.regexp_replace("path", "^file:", ""))


def _check_mode(mode: str) -> bool:
    if mode not in ("strict", "drop"):
        raise ValueError(f"mode must be 'strict' or 'drop', not {mode!r}")
    return mode == "strict"
