"""Atomic, versioned commits.

Spark's ``overwrite`` deletes before it writes, and an interrupted ``append`` can leave partial output. Data is
therefore always written to a new folder and becomes visible only when a numbered JSON commit record references it.
A job that fails before then has no effect. Committed data is never modified or deleted, so readers are unaffected.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tabledoc.sources import files


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first. No data from the failed write is visible."""


def new_data_folder() -> str:
    """Return a unique folder path for one write, relative to its table or export."""
    return f"data/{uuid.uuid4().hex}"


def read_latest_version(spark: SparkSession, path: str) -> tuple[int, dict]:
    """Return the latest version at ``path`` and its commit record, or ``(0, {})`` if there is none.

    Version numbers are contiguous, so an exponential search finds the latest without listing the full history.
    """
    version, step = 0, 1
    while step:
        if files.exists(spark, _version_file_path(path, version + step)):
            version, step = version + step, step * 2
        else:
            step //= 2
    return version, (
        json.loads(files.read_text(spark, _version_file_path(path, version)))
        if version
        else {}
    )


def commit_version(spark: SparkSession, path: str, version: int, record: dict) -> None:
    """Commit a version, or raise ``ConcurrentWriteError`` if it already exists."""
    try:
        files.create_text(spark, _version_file_path(path, version), json.dumps(record))
    except FileExistsError as error:
        raise ConcurrentWriteError(
            f"version {version} of {path} was published by another writer"
        ) from error


@contextmanager
def new_export(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an output folder and commit it as the current export at ``path`` if the block succeeds."""
    version, _ = read_latest_version(spark, path)
    folder = new_data_folder()
    yield f"{path}/{folder}"
    commit_version(spark, path, version + 1, {"parts": [folder]})


def get_current_export_path(spark: SparkSession, path: str) -> str:
    """Return the folder of the latest committed export at ``path``."""
    _, record = read_latest_version(spark, path)
    if not record:
        raise FileNotFoundError(f"nothing has been exported to {path}")
    return f"{path}/{record['parts'][0]}"


def find_unreferenced_folders(spark: SparkSession, path: str) -> list[str]:
    """List data folders left by old versions and failed writes. Safe to delete only while no job is using ``path``."""
    if not files.exists(spark, f"{path}/data"):
        return []
    _, record = read_latest_version(spark, path)
    referenced = {part.split("/")[1] for part in record.get("parts", [])}
    return [
        f"{path}/data/{name}"
        for name in files.list_names(spark, f"{path}/data")
        if name not in referenced
    ]


def _version_file_path(path: str, version: int) -> str:
    return f"{path}/versions/{version:010d}.json"
