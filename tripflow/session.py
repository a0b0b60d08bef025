"""Session helpers: the shared work folder, scoped settings and materialisation.

Every job that writes tables or cuts lineage does so under the shared folder that
the cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a fresh folder of its own (tests and laptops); a cluster session
without it is an error, because a machine-local folder is not visible to other
executors.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and job tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="tripflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder name under the shared root that no other run uses."""
    return f"{shared_root(spark)}/tripflow/{label}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Set SQL settings for the duration of a block and restore them afterwards."""
    previous: dict[str, str | None] = {}
    for key, value in settings.items():
        previous[key] = spark.conf.get(key, None)
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return a fresh read of it.

    Used where a plan must not read the table it is about to overwrite, and to
    cut long lineages; the files live in the shared folder, so the result
    survives the loss of any executor.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Jobs whose tasks run Python (pandas steps, file transfers) refer to
    functions of this package. The package is zipped once per application
    into the shared folder and added with ``addPyFile``, as ``--py-files``
    would at submit time.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import io
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{new_run_dir(spark, 'lib')}/tripflow.zip"
    from tripflow.sources.paths import filesystem_for
    filesystem, path = filesystem_for(target)
    filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with filesystem.open_output_stream(path) as out:
        out.write(buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
