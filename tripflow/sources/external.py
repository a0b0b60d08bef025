"""Tables over files that stay where they are.

Such a table holds a definition and no rows. Its files are listed again at each read through ``read_external``, so changed
and added files show, and dropping the table leaves them alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tripflow.operators.writers import Warehouse, quote, sql_text
from tripflow.session import session_conf
from tripflow.sources.files import CSV_FORM

#: Takes the first surplus field of a line, so that Spark picks the declared fields by position and skips the rest.
SURPLUS = "_surplus"


def _define(wh: Warehouse, table: str, columns: str, fmt: str, path: str, options: dict[str, str]) -> None:
    settings = ", ".join(f"{sql_text(k)} {sql_text(v)}" for k, v in {**options, "path": path}.items())
    wh.spark.sql(f"CREATE TABLE {wh.name(table)} {columns} USING {fmt} OPTIONS ({settings})")


def define_typed_csv(wh: Warehouse, table: str, path: str, schema: T.StructType) -> None:
    """A table over headed CSV files with declared types, bound by position.

    Lines may have more fields than ``schema`` has columns. A value that does not fit its type fails the read, and an
    empty field is NULL. ``table`` shows the declared columns of ``<table>_files``, which holds the definition.
    """
    fields = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    _define(wh, f"{table}_files", f"({fields}, {quote(SURPLUS)} string)", "csv", path, {**CSV_FORM, "mode": "FAILFAST"})
    wh.spark.sql(f"CREATE VIEW {wh.name(table)} AS SELECT {', '.join(quote(c) for c in schema.names)} "
                 f"FROM {wh.name(f'{table}_files')}")


def define_wildcard_files(wh: Warehouse, table: str, folder: str, names: Sequence[str], fmt: str) -> None:
    """One table over the files of ``folder`` whose name matches any of the wildcards ``names``.

    Types are taken from the files that are there now; those of CSV files from their values.
    """
    options = {**CSV_FORM, "inferSchema": "true", "mode": "FAILFAST"} if fmt == "csv" else {}
    with session_conf(wh.spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}):
        _define(wh, table, "", fmt, f"{folder.rstrip('/')}/{{{','.join(names)}}}", options)


def read_external(wh: Warehouse, table: str) -> DataFrame:
    """The rows that the files of an external table hold now."""
    holder = f"{table}_files"
    wh.refresh(holder if wh.exists(holder) else table)
    return wh.read(table)


def drop_external(wh: Warehouse, table: str) -> None:
    """Forget the definition; the files stay."""
    if wh.exists(f"{table}_files"):
        wh.spark.sql(f"DROP VIEW {wh.name(table)}")
        table = f"{table}_files"
    wh.spark.sql(f"DROP TABLE {wh.name(table)}")
