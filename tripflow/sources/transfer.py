"""File transfers run as Spark tasks: fetch monthly files, publish them to the lake.

A manifest row names one file and where it comes from. The manifest is spread
over tasks and each task copies its files with ``pyarrow.fs`` (local, HDFS or
object stores, whichever the cluster has) or plain HTTP, in 8 MiB chunks.
A failure of one file is recorded in its status row and never stops the
others. Results are DataFrames, so a job stores them as a status table.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from tripflow.session import ship_package
from tripflow.sources.paths import filesystem_for

CHUNK = 8 * 1024 * 1024

STATUS_SCHEMA = ("file_name string, source_uri string, target_uri string, status string, "
                 "bytes bigint, attempts int, error string")


def _filesystem(uri: str):
    return filesystem_for(uri)


def _open_source(uri: str):
    if uri.startswith(("http://", "https://")):
        return urllib.request.urlopen(uri, timeout=60)
    filesystem, path = _filesystem(uri)
    return filesystem.open_input_stream(path)


def copy_uri(source: str, target: str) -> int:
    """Copy one file; returns the number of bytes written."""
    filesystem, path = _filesystem(target)
    parent = path.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    written = 0
    with _open_source(source) as src, filesystem.open_output_stream(path) as dst:
        while True:
            chunk = src.read(CHUNK)
            if not chunk:
                break
            dst.write(chunk)
            written += len(chunk)
    return written


def stored_size(uri: str) -> int | None:
    """Size of a stored file, or None when it does not exist."""
    from pyarrow import fs
    filesystem, path = _filesystem(uri)
    info = filesystem.get_file_info(path)
    return None if info.type == fs.FileType.NotFound else info.size


def _classify(error: Exception) -> str:
    if isinstance(error, FileNotFoundError):
        return "not_found"
    if isinstance(error, urllib.error.HTTPError) and error.code == 404:
        return "not_found"
    return "error"


def _transfer_rows(rows: pd.DataFrame, retries: int, wait: float, verify: bool) -> pd.DataFrame:
    out = []
    for source, target, name in zip(rows["source_uri"], rows["target_uri"], rows["file_name"]):
        status, written, error, attempt = "error", None, None, 0
        for attempt in range(1, retries + 1):
            try:
                written = copy_uri(source, target)
                if verify and stored_size(target) != written:
                    raise OSError(f"{target} missing or incomplete after copy")
                status, error = "ok", None
                break
            except Exception as exc:  # one file's failure is reported, not raised
                status, error = _classify(exc), f"{type(exc).__name__}: {exc}"
                if status == "not_found" or attempt == retries:
                    break
                time.sleep(wait * attempt)
        out.append((name, source, target, status, written, attempt, error))
    return pd.DataFrame(out, columns=["file_name", "source_uri", "target_uri", "status",
                                      "bytes", "attempts", "error"])


def transfer_files(files: DataFrame, retries: int = 1, wait: float = 5.0, verify: bool = False,
                   parallelism: int | None = None) -> DataFrame:
    """Copy every (file_name, source_uri, target_uri) row; one status row per file.

    ``parallelism`` caps how many files move at once (the number of tasks).
    """
    ship_package(files.sparkSession)
    spread = files.select("file_name", "source_uri", "target_uri")
    spread = spread.repartition(parallelism) if parallelism else spread.repartition(
        files.sparkSession.sparkContext.defaultParallelism)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _transfer_rows(batch, retries, wait, verify)

    return spread.mapInPandas(run, STATUS_SCHEMA)


def fetch_files(manifest: DataFrame, base_uri: str, dest: str,
                parallelism: int | None = None) -> DataFrame:
    """Fetch every manifest file (``service``, ``file_name``) from
    ``base_uri/<service>/<file_name>`` into ``dest/<service>/``."""
    from pyspark.sql import functions as F
    files = manifest.select(
        "file_name",
        F.concat_ws("/", F.lit(base_uri.rstrip("/")), "service", "file_name").alias("source_uri"),
        F.concat_ws("/", F.lit(dest.rstrip("/")), "service", "file_name").alias("target_uri"))
    return transfer_files(files, retries=1, parallelism=parallelism)


def publish_files(fetched: DataFrame, lake: str, retries: int = 3, wait: float = 5.0,
                  parallelism: int | None = None) -> DataFrame:
    """Copy fetched files to the lake, check each exists there, retry up to ``retries``."""
    from pyspark.sql import functions as F
    ok = fetched.where(F.col("status") == "ok")
    name_in_lake = F.element_at(F.split("target_uri", "/"), -2)
    files = ok.select(
        "file_name", F.col("target_uri").alias("source_uri"),
        F.concat_ws("/", F.lit(lake.rstrip("/")), name_in_lake, "file_name").alias("target_uri"))
    return transfer_files(files, retries=retries, wait=wait, verify=True,
                          parallelism=parallelism)


RECORD_SCHEMA = "record_key string, source_uri string, status string, body string, error string"


def _read_text(uri: str) -> str:
    with _open_source(uri) as src:
        return src.read().decode("utf-8")


def fetch_keyed_records(keys: DataFrame, uri_pattern: str, key_col: str = "key",
                        parallelism: int | None = None) -> DataFrame:
    """Fetch one document per key from ``uri_pattern`` (``{key}`` is replaced).

    Returns one row per key with the raw body and a status; a failed key
    never stops the others. Parse the bodies with ``from_json`` and a
    declared schema.
    """
    from pyspark.sql import functions as F
    ship_package(keys.sparkSession)
    spread = keys.select(F.col(key_col).cast("string").alias("record_key"))
    spread = spread.repartition(parallelism or keys.sparkSession.sparkContext.defaultParallelism)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key in batch["record_key"]:
                uri = uri_pattern.replace("{key}", str(key))
                try:
                    out.append((key, uri, "ok", _read_text(uri), None))
                except Exception as exc:  # one key's failure is reported, not raised
                    out.append((key, uri, _classify(exc), None,
                                f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["record_key", "source_uri", "status", "body",
                                             "error"])

    return spread.mapInPandas(run, RECORD_SCHEMA)
