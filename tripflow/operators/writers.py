"""Tables and write strategies on plain Parquet catalog tables.

Without a transactional table format, the strategies are joins plus writes:

* ``append_rows``: add rows, duplicates left for staging to remove.
* ``truncate_insert``: empty and reload, keeping the table definition.
* ``replace_table``: full rebuild (also the first-run path of every strategy).
* ``replace_time_window``: delete rows of a time window, insert the batch.
* ``delete_insert``: delete rows whose key occurs in the batch, insert the batch.
* ``merge_upsert``: replace matched rows, insert the rest.

Partitioned tables are rewritten only in the partitions a write touches, with
dynamic partition overwrite; partitions left empty are dropped through the
catalog. A whole table is never overwritten: the new rows go to a new table, which
then takes the old one's place. Every plan that reads the partitions it overwrites is first
materialised under the warehouse's scratch folder. One writer per table is
assumed, as with any non-transactional table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.time import TimeLike, in_window
from tripflow.session import materialize, new_run_dir, session_conf

DYNAMIC = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
# Property of a complete new table until it has taken the place of the one that it names.
SUCCESSOR = "tripflow.takes.place.of"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """A catalog database of managed Parquet tables under one shared folder."""

    def __init__(self, spark: SparkSession, root: str, database: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._settled: set[str] = set()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote(database)} LOCATION {sql_text(self.root)}"
        )

    @classmethod
    def for_run(cls, spark: SparkSession, label: str) -> Warehouse:
        """A fresh warehouse for one job run, under the shared folder."""
        root = new_run_dir(spark, label)
        return cls(spark, root, f"tripflow_{label}_{uuid.uuid4().hex[:10]}")

    def name(self, table: str) -> str:
        return f"{quote(self.database)}.{quote(table)}"

    def exists(self, table: str) -> bool:
        self.settle(table)
        return self.spark.catalog.tableExists(self.name(table))

    def read(self, table: str) -> DataFrame:
        self.settle(table)
        return self.spark.table(self.name(table))

    def properties(self, table: str) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect())

    def successors(self, table: str) -> list[str]:
        """Complete new tables that have yet to take the place of ``table``."""
        found = self.spark.sql(f"SHOW TABLES IN {quote(self.database)} LIKE {sql_text(table + '__*')}").collect()
        return [r.tableName for r in found if self.properties(r.tableName).get(SUCCESSOR) == table]

    def settle(self, table: str) -> None:
        """Finish a swap of ``table`` that was stopped after its old version had gone.

        Looked at once for each table, as only the end of a process can leave a swap unfinished.
        """
        if table in self._settled:
            return
        if not self.spark.catalog.tableExists(self.name(table)):
            waiting = self.successors(table)
            if not waiting:
                return
            self.spark.sql(f"ALTER TABLE {self.name(waiting[0])} RENAME TO {self.name(table)}")
        if SUCCESSOR in self.properties(table):
            if self.partition_columns(table):
                # The files moved with the table; its partitions have to be found again.
                self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")
            self.spark.sql(f"ALTER TABLE {self.name(table)} UNSET TBLPROPERTIES ({sql_text(SUCCESSOR)})")
            self.refresh(table)
        self._settled.add(table)

    def refresh(self, table: str) -> None:
        """Forget cached file listings of the table after a write.

        A write made through another session (a stream's micro-batch runs in
        a clone of the session) leaves this session's listing stale.
        """
        self.spark.catalog.refreshTable(self.name(table))

    def columns(self, table: str) -> list[str]:
        return self.read(table).columns

    def partition_columns(self, table: str) -> list[str]:
        cols = self.spark.catalog.listColumns(f"{quote(self.database)}.{quote(table)}")
        return [c.name for c in cols if c.isPartition]

    def location(self, table: str) -> str:
        """The folder of a table's files."""
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}").where("col_name = 'Location'")
        return described.first().data_type

    def scratch(self, label: str) -> str:
        """A new folder name for staged data of this warehouse."""
        return f"{self.root}/_staged/{label}-{uuid.uuid4().hex[:12]}"

    def path(self, label: str) -> str:
        """A folder under the warehouse root for file outputs."""
        return f"{self.root}/{label}"

    def drop(self, table: str) -> None:
        self.forget_successors(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")

    def forget_successors(self, table: str) -> None:
        """Keep new tables of a stopped write from taking the place of ``table`` later."""
        for name in self.successors(table):
            self.spark.sql(f"ALTER TABLE {self.name(name)} UNSET TBLPROPERTIES ({sql_text(SUCCESSOR)})")


def _ddl_columns(schema: T.StructType, comments: Mapping[str, str]) -> str:
    parts = []
    for field in schema.fields:
        text = f"{quote(field.name)} {field.dataType.simpleString()}"
        if field.name in comments:
            text += f" COMMENT {sql_text(comments[field.name])}"
        parts.append(text)
    return ", ".join(parts)


def ensure_table(wh: Warehouse, table: str, schema: T.StructType,
                 partition_by: Sequence[str] = (),
                 comments: Mapping[str, str] | None = None) -> None:
    """Create the table if it is absent, with column descriptions.

    Partition columns must come last in ``schema``, as in every Parquet
    catalog table.
    """
    wh.settle(table)
    statement = (f"CREATE TABLE IF NOT EXISTS {wh.name(table)} "
                 f"({_ddl_columns(schema, comments or {})}) USING parquet")
    if partition_by:
        statement += f" PARTITIONED BY ({', '.join(quote(c) for c in partition_by)})"
    wh.spark.sql(statement)


def table_ddl(wh: Warehouse, table: str) -> str:
    """The ``CREATE TABLE`` text of an existing table."""
    return wh.spark.sql(f"SHOW CREATE TABLE {wh.name(table)}").first()[0]


def _in_table_order(wh: Warehouse, table: str, df: DataFrame) -> DataFrame:
    return df.select(*[F.col(quote(c)) for c in wh.columns(table)])


def _swap_in(wh: Warehouse, table: str, fill: Callable[[str], None]) -> None:
    """Fill a new table, then let it take the place of ``table``.

    The old rows stay readable until the new ones are complete. From then on the new table says whose place it takes,
    so a stop at any point leaves either version: the next use of the table finishes the swap.
    """
    fresh = f"{table}__{uuid.uuid4().hex[:12]}"
    try:
        fill(fresh)
    except BaseException:
        wh.drop(fresh)
        raise
    wh.forget_successors(table)
    wh.spark.sql(f"ALTER TABLE {wh.name(fresh)} SET TBLPROPERTIES ({sql_text(SUCCESSOR)} = {sql_text(table)})")
    wh._settled.discard(table)
    wh.spark.sql(f"DROP TABLE IF EXISTS {wh.name(table)}")
    wh.settle(table)


def replace_table(wh: Warehouse, table: str, df: DataFrame,
                  partition_by: Sequence[str] = (), sort_within: Sequence[str] = (),
                  comments: Mapping[str, str] | None = None) -> DataFrame:
    """Create or replace ``table`` with the rows of ``df``; returns the table.

    With ``partition_by``, rows are clustered by the partition columns first,
    so each partition is written by as few tasks as possible, and
    ``sort_within`` orders rows inside the files. The rebalance hint lets
    adaptive execution split a large partition over several tasks and merge
    small ones, so a hot day or month does not land on one task.
    """
    out = df
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    if sort_within:
        out = out.sortWithinPartitions(*partition_by, *sort_within)
    writer = out.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    _swap_in(wh, table, lambda fresh: writer.saveAsTable(wh.name(fresh)))
    if comments:
        for col, text in comments.items():
            if col in df.columns:
                wh.spark.sql(f"ALTER TABLE {wh.name(table)} ALTER COLUMN {quote(col)} "
                             f"COMMENT {sql_text(text)}")
    return wh.read(table)


def create_empty_like(wh: Warehouse, table: str, schema: T.StructType,
                      partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace ``table`` by an empty table of exactly ``schema``."""
    wh.drop(table)
    ensure_table(wh, table, schema, partition_by)
    return wh.read(table)


def append_rows(wh: Warehouse, table: str, df: DataFrame) -> None:
    """Add rows by column name; the table must exist."""
    _in_table_order(wh, table, df).write.insertInto(wh.name(table))
    wh.refresh(table)


def truncate_insert(wh: Warehouse, table: str, df: DataFrame) -> DataFrame:
    """Empty the table and load ``df``, keeping the table's definition."""
    _rewrite_whole(wh, table, df)
    return wh.read(table)


def null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on ``keys`` where NULL equals NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def partition_values(df: DataFrame, cols: Sequence[str]) -> list[dict]:
    """Distinct partition values of ``df``: bounded by the partition count."""
    return [r.asDict() for r in df.select(*cols).distinct().collect()]


def partition_spec(values: Mapping[str, object]) -> str:
    parts = []
    for col, value in values.items():
        text = "NULL" if value is None else sql_text(str(value))
        parts.append(f"{quote(col)} = {text}")
    return "PARTITION (" + ", ".join(parts) + ")"


def existing_partitions(wh: Warehouse, table: str) -> list[dict[str, str | None]]:
    """The partitions that the catalog knows, with their values as text."""
    cols = wh.partition_columns(table)
    rows = wh.spark.sql(f"SHOW PARTITIONS {wh.name(table)}").collect()
    out = []
    for row in rows:
        spec = {}
        for part in row[0].split("/"):
            name, _, value = part.partition("=")
            spec[name] = None if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value)
        out.append({c: spec.get(c) for c in cols})
    return out


def _rewrite_partitions(wh: Warehouse, table: str, rows: DataFrame,
                        touched: list[dict]) -> None:
    """Make ``rows`` the whole content of the touched partitions.

    ``rows`` must already be materialised (it may come from the table).
    Partitions of ``touched`` with no row in ``rows`` are dropped.
    """
    cols = wh.partition_columns(table)
    with session_conf(wh.spark, DYNAMIC), session_conf(rows.sparkSession, DYNAMIC):
        _in_table_order(wh, table, rows).hint("rebalance", *cols).write.insertInto(
            wh.name(table), overwrite=True)
    wh.refresh(table)
    kept = {tuple(str(v) if v is not None else None for v in p.values())
            for p in partition_values(rows, cols)}
    existing = {tuple(p.values()) for p in existing_partitions(wh, table)}
    empty = []
    for spec in touched:
        key = tuple(str(spec[c]) if spec[c] is not None else None for c in cols)
        if key not in kept and key in existing:
            empty.append(partition_spec({c: spec[c] for c in cols}))
    if empty:
        wh.spark.sql(f"ALTER TABLE {wh.name(table)} DROP IF EXISTS " + ", ".join(empty))
        wh.refresh(table)


def _rewrite_whole(wh: Warehouse, table: str, rows: DataFrame) -> None:
    """Make ``rows`` the whole content of ``table``, keeping its definition."""
    def fill(fresh: str) -> None:
        wh.spark.sql(f"CREATE TABLE {wh.name(fresh)} LIKE {wh.name(table)}")
        append_rows(wh, fresh, rows)
    _swap_in(wh, table, fill)


class WindowViolation(ValueError):
    """A batch row lies outside the window it is written for."""


def partition_match(cols: Sequence[str], touched: list[dict]) -> Column:
    """A predicate selecting the touched partitions, prunable at the scan."""
    if len(cols) == 1:
        col = cols[0]
        values = [spec[col] for spec in touched if spec[col] is not None]
        match = F.col(col).isin(values)
        if any(spec[col] is None for spec in touched):
            match = match | F.col(col).isNull()
        return match
    return reduce(lambda a, b: a | b, [
        reduce(lambda x, y: x & y, [
            F.col(c).isNull() if spec[c] is None else (F.col(c) == F.lit(spec[c]))
            for c in cols])
        for spec in touched])


_OUTSIDE = "row outside the replaced window"


def _guard_window(batch: DataFrame, ts_col: str, start: TimeLike, end: TimeLike) -> DataFrame:
    """The batch with a check that fails the writing job on any row outside the window.

    The check runs inside the write, so a violating batch costs no extra pass;
    a failed job commits no file.
    """
    window = in_window(F.col(ts_col), start, end)
    message = F.lit(f"{_OUTSIDE} [{start}, {end})")
    return batch.withColumn(ts_col, F.when(window, F.col(ts_col))
                            .otherwise(F.raise_error(message)))


def _rejecting_outside(write):
    """Run a write, turning a window-check failure into ``WindowViolation``."""
    try:
        return write()
    except Exception as exc:
        if _OUTSIDE in str(exc):
            raise WindowViolation(str(exc).split("\n")[0]) from exc
        raise


def replace_time_window(wh: Warehouse, table: str, batch: DataFrame, ts_col: str,
                        start: TimeLike, end: TimeLike,
                        partition_filter: Column | None = None) -> DataFrame:
    """Delete table rows with ``ts_col`` in ``[start, end)`` and insert ``batch``.

    Rows outside the window never change. A batch row outside the window (or
    without a time) fails the run before any file is committed. When the
    table holds no row of the window the batch is appended directly;
    otherwise, on a partitioned table, only the partitions holding window
    rows or batch rows are rewritten and partitions the window empties are
    dropped. ``partition_filter``, a predicate on the partition columns implied
    by the window, lets the scan of the table skip every other partition.
    """
    window = in_window(F.col(ts_col), start, end)
    guarded = _guard_window(batch, ts_col, start, end)
    target = wh.read(table)
    cols = wh.partition_columns(table)
    scoped = target if partition_filter is None else target.where(partition_filter)
    if cols:
        in_target = partition_values(scoped.where(window), cols)
        nothing_to_delete = not in_target
    else:
        in_target = []
        nothing_to_delete = scoped.where(window).limit(1).isEmpty()
    if nothing_to_delete:
        # Appending keeps every row outside the window.
        _rejecting_outside(lambda: append_rows(
            wh, table, guarded.hint("rebalance", *cols) if cols else guarded))
        return wh.read(table)
    staged_batch = _rejecting_outside(
        lambda: materialize(guarded, wh.scratch(f"{table}-batch")))
    if not cols:
        survivors = target.where(~window | F.col(ts_col).isNull())
        rows = materialize(survivors.unionByName(_in_table_order(wh, table, staged_batch)),
                           wh.scratch(f"{table}-rows"))
        _rewrite_whole(wh, table, rows)
        return wh.read(table)
    touched = in_target + [p for p in partition_values(staged_batch, cols)
                           if p not in in_target]
    survivors = target.where(partition_match(cols, touched) & (~window | F.col(ts_col).isNull()))
    if survivors.limit(1).isEmpty():
        # The touched partitions lie wholly inside the window.
        rows = staged_batch
    else:
        rows = materialize(survivors.unionByName(_in_table_order(wh, table, staged_batch)),
                           wh.scratch(f"{table}-rows"))
    _rewrite_partitions(wh, table, rows, touched)
    return wh.read(table)


def delete_insert(wh: Warehouse, table: str, batch: DataFrame,
                  keys: Sequence[str], partitions_from_batch: bool = False) -> DataFrame:
    """Delete table rows whose ``keys`` value occurs in the batch, then insert it.

    When the partition columns are part of ``keys``, only the partitions of
    the batch are read and rewritten. ``partitions_from_batch`` states that
    rows matching a batch key can only lie in the batch's own partitions
    (a replayed batch, for instance), which allows the same narrowing.
    """
    staged_batch = materialize(_in_table_order(wh, table, batch), wh.scratch(f"{table}-batch"))
    target = wh.read(table)
    batch_keys = staged_batch.select(*keys).distinct()
    cols = wh.partition_columns(table)
    if cols and (set(cols) <= set(keys) or partitions_from_batch):
        touched = partition_values(staged_batch, cols)
        scope = target.where(partition_match(cols, touched))
        survivors = scope.join(batch_keys, null_safe_match(scope, batch_keys, keys), "left_anti")
        rows = materialize(survivors.unionByName(staged_batch), wh.scratch(f"{table}-rows"))
        _rewrite_partitions(wh, table, rows, touched)
    else:
        survivors = target.join(batch_keys, null_safe_match(target, batch_keys, keys),
                                "left_anti")
        rows = materialize(survivors.unionByName(staged_batch), wh.scratch(f"{table}-rows"))
        _rewrite_whole(wh, table, rows)
    return wh.read(table)


class DuplicateKeyError(ValueError):
    """The source of an upsert holds a key more than once."""


def merge_upsert(wh: Warehouse, table: str, source: DataFrame,
                 keys: Sequence[str], partitions_from_source: bool = False) -> DataFrame:
    """Replace table rows matching a source key and insert unmatched source rows.

    A source with a repeated key is rejected. On a partitioned table the
    rewritten partitions are those of the source rows and those of the
    matched table rows, so a row that moves to another partition leaves its
    old partition too. ``partitions_from_source`` states that the key
    determines the partition (rows cannot move), so only the source's
    partitions are read and rewritten.
    """
    staged = materialize(_in_table_order(wh, table, source), wh.scratch(f"{table}-source"))
    dupes = staged.groupBy(*keys).count().where("count > 1")
    if not dupes.limit(1).isEmpty():
        raise DuplicateKeyError(f"source rows repeat a key of {table}")
    target = wh.read(table)
    src_keys = staged.select(*keys)
    cols = wh.partition_columns(table)
    if not cols:
        survivors = target.join(src_keys, null_safe_match(target, src_keys, keys), "left_anti")
        rows = materialize(survivors.unionByName(staged), wh.scratch(f"{table}-rows"))
        _rewrite_whole(wh, table, rows)
        return wh.read(table)
    if partitions_from_source:
        touched = partition_values(staged, cols)
    else:
        matched = target.join(src_keys, null_safe_match(target, src_keys, keys), "left_semi")
        touched_df = matched.select(*cols).unionByName(staged.select(*cols)).distinct()
        touched = partition_values(touched_df, cols)
    scope = target.where(partition_match(cols, touched))
    survivors = scope.join(src_keys, null_safe_match(scope, src_keys, keys), "left_anti")
    rows = materialize(survivors.unionByName(staged), wh.scratch(f"{table}-rows"))
    _rewrite_partitions(wh, table, rows, touched)
    return wh.read(table)


def replace_where(wh: Warehouse, table: str, condition: Column, rows: DataFrame) -> DataFrame:
    """Delete the rows matching ``condition`` and insert ``rows`` (small tables).

    The table is rewritten in one pass from a materialised copy.
    """
    survivors = wh.read(table).where(~F.coalesce(condition, F.lit(False)))
    staged = materialize(survivors.unionByName(_in_table_order(wh, table, rows)),
                         wh.scratch(f"{table}-rows"))
    _rewrite_whole(wh, table, staged)
    return wh.read(table)


def full_refresh(wh: Warehouse, table: str, df: DataFrame, schema: T.StructType,
                 partition_by: Sequence[str] = ()) -> DataFrame:
    """Drop and recreate the table with the incremental schema, then load ``df``."""
    def fill(fresh: str) -> None:
        ensure_table(wh, fresh, schema, partition_by)
        append_rows(wh, fresh, df.hint("rebalance", *partition_by) if partition_by else df)
    _swap_in(wh, table, fill)
    return wh.read(table)


def create_view(wh: Warehouse, view: str, query: DataFrame | str) -> DataFrame:
    """A stored view: no rows of its own, always reading its sources."""
    if isinstance(query, DataFrame):
        raise TypeError("a stored view needs SQL text over catalog tables")
    wh.spark.sql(f"CREATE OR REPLACE VIEW {wh.name(view)} AS {query}")
    return wh.read(view)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  mode: str = "errorifexists") -> None:
    """Write Parquet to a parameterised path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON Lines: one object per line, NULL fields omitted."""
    df.write.mode(mode).json(path)
