"""Readers and writers for monthly files in CSV, gzip CSV, Parquet and JSON.

Readers take a declared schema wherever one is known: inference costs an
extra pass over the data and guesses types per file. CSV fields are bound to
the declared schema by header name, and a value that does not parse fails the
read instead of turning into NULL. A gzip file cannot be split, so many files
are read at once, one task per file.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.session import session_conf
from tripflow.sources.paths import filesystem_for

# Suffixes and the reader each one selects.
FORMAT_BY_SUFFIX = {".parquet": "parquet", ".csv": "csv", ".csv.gz": "csv"}


def file_name_col() -> F.Column:
    """Base name of the file a row was read from, without a ``.gz`` suffix."""
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    return F.regexp_replace(name, r"\.gz$", "")


def csv_header(uri: str) -> tuple[str, ...]:
    """Column names in the first line of a CSV file (gzip included)."""
    import io

    filesystem, path = filesystem_for(uri)
    # The stream is decompressed according to the file suffix (.gz, .bz2, ...).
    with filesystem.open_input_stream(path, compression="detect") as stream:
        line = io.TextIOWrapper(stream, encoding="utf-8").readline()
    return tuple(name.strip().strip('"') for name in line.rstrip("\r\n").split(","))


def scan_csv_typed(spark: SparkSession, paths: str | Sequence[str],
                   schema: T.StructType, with_file_name: bool = False) -> DataFrame:
    """Headed CSV (gzip included) read with a declared schema, failing on bad values.

    Fields are bound by header name: files are grouped by their header line
    (one line per file is read to find it) and each group is read with the
    declared types in that group's column order, so a file whose columns
    come in another order still reads correctly. Header columns that are not
    declared are read as text and dropped; declared columns a file lacks are
    NULL. An empty field is NULL.
    """
    files = [r.path for r in list_files(spark, paths).collect()]
    declared = {f.name: f.dataType for f in schema.fields}
    groups: dict[tuple[str, ...], list[str]] = {}
    for uri in sorted(files):
        groups.setdefault(csv_header(uri), []).append(uri)
    frames = []
    for header, uris in groups.items():
        file_schema = T.StructType([T.StructField(n, declared.get(n, T.StringType()), True)
                                    for n in header])
        df = (spark.read.schema(file_schema)
              .option("header", True)
              .option("enforceSchema", False)
              .option("mode", "FAILFAST")
              .option("timestampNTZFormat", CSV_FORM["timestampNTZFormat"])
              .csv(uris))
        cols = [F.col(f"`{n}`") if n in header else F.lit(None).cast(t).alias(n)
                for n, t in declared.items()]
        if with_file_name:
            cols = [file_name_col().alias("filename"), *cols]
        frames.append(df.select(*cols))
    if not frames:
        empty = spark.createDataFrame([], schema)
        return empty.select(F.lit(None).cast("string").alias("filename"), "*") \
            if with_file_name else empty
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def scan_csv_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Headed CSV with column types taken from the values (an extra pass)."""
    return spark.read.csv(list(paths) if not isinstance(paths, str) else paths,
                          header=True, inferSchema=True)


def scan_json(spark: SparkSession, paths: str | Sequence[str],
              schema: T.StructType | None = None, multiline: bool = False) -> DataFrame:
    """JSON Lines (or multi-line JSON documents), with a declared schema if given."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(list(paths) if not isinstance(paths, str) else paths)


#: How CSV files are written and read here: times with their fraction of a second, NULL as an empty field.
CSV_FORM = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]", "nullValue": ""}
#: Files that one task writes side by side. A task with more of them sorts its remaining rows by file.
OPEN_FILES = 8


def write_named_files(df: DataFrame, folder: str, name: str, fmt: str = "csv",
                      options: Mapping[str, str] = CSV_FORM) -> None:
    """Write the rows of each value of the column ``name`` as one file of that name in ``folder``.

    A file is written by one task, row by row, and its rows are not sorted first, so memory does not grow with the file.
    Files are renamed once all are complete.
    """
    from pyarrow import fs

    written = f"{folder.rstrip('/')}/_written-{uuid.uuid4().hex[:12]}"
    with session_conf(df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES)}):
        df.repartition(name).write.partitionBy(name).options(**options).format(fmt).save(written)
    filesystem, root = filesystem_for(written)
    for info in filesystem.get_file_info(fs.FileSelector(root, recursive=True)):
        if info.type == fs.FileType.File and info.base_name.startswith("part-"):
            value = info.path.rsplit("/", 2)[1].partition("=")[2]
            filesystem.move(info.path, f"{root.rsplit('/', 1)[0]}/{unquote(value)}")


def scan_csv_positional(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType) -> DataFrame:
    """CSV fields bound to ``schema`` by position, whatever the header line says.

    A line with too few or too many fields, or a value that does not fit its type, fails the read. Lines are only checked in
    full when all columns are used.
    """
    return (spark.read.schema(schema).options(**CSV_FORM).option("mode", "FAILFAST")
            .csv([paths] if isinstance(paths, str) else list(paths)))


def suffix_format(name: str) -> str | None:
    """The reader for a file name, by its longest matching suffix; None to skip."""
    for suffix in sorted(FORMAT_BY_SUFFIX, key=len, reverse=True):
        if name.endswith(suffix):
            return FORMAT_BY_SUFFIX[suffix]
    return None


def list_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """(path, name) of every file under the given folders, files or globs.

    Only the listing is read; file contents are pruned away.
    """
    listing = (spark.read.format("binaryFile")
               .option("recursiveFileLookup", True)
               .load([paths] if isinstance(paths, str) else list(paths))
               .select("path"))
    return listing.select("path", F.element_at(F.split("path", "/"), -1).alias("name"))


def scan_by_extension(spark: SparkSession, folder: str, schema: T.StructType
                      ) -> tuple[DataFrame, list[str]]:
    """Read every Parquet, CSV and gzip CSV file of a folder with ``schema``.

    Returns the rows, with ``filename`` (the file name without ``.gz``), and
    the names of skipped files. The file listing is one row per file, so it
    is collected to pick a reader per format; the rows are not.
    """
    paths = [(r.path, r.name) for r in list_files(spark, folder).collect()]
    by_format: dict[str, list[str]] = {}
    skipped = []
    for path, name in sorted(paths):
        fmt = suffix_format(name)
        if fmt is None:
            skipped.append(name)
        else:
            by_format.setdefault(fmt, []).append(path)
    frames = []
    if "parquet" in by_format:
        parquet = spark.read.parquet(*by_format["parquet"])
        frames.append(parquet.select(file_name_col().alias("filename"),
                                     *[F.col(f.name).cast(f.dataType) for f in schema.fields]))
    if "csv" in by_format:
        frames.append(scan_csv_typed(spark, by_format["csv"], schema, with_file_name=True))
    if not frames:
        raise FileNotFoundError(f"no readable file in {folder}")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out, skipped
