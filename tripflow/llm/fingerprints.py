"""Document fingerprints that tell which paragraphs differ: invertible Bloom lookup sketches.

A text is cut into its paragraphs, and these after every word of more than nine letters. A word put in or taken
out thus changes the piece around it and no other. Each distinct piece's 64-bit digest goes into one cell of each of three tables; a cell keeps the count, the digests' XOR and the XOR of
their checks. Subtracting two sketches cancels what the texts share. A cell left with a single
digest reveals it, and taking it out of its other cells reveals more. If cells remain, the pair is
retried with a larger sketch. What comes out are the digests that only one of the texts has. Everything runs as SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.session import materialize, new_run_dir
from tripflow.sources.tables import read_table

# Short words up to the next long one or the end of the line, or a long word alone.
PIECE = r"(?:\S{1,9}+(?!\S)[^\S\n]*+)++\S*+|\S++"
TABLES, CELLS, GROWTH, ROUNDS = 3, 8, 8, 2
# Cells in each table for every digest that differs; with fewer, many sketches do not peel in these rounds.
ROOM = 1.25
# Cells of each table that one task works on.
PART_CELLS = 100_000


def paragraph_digests(text: Column) -> Column:
    """Digests of the distinct pieces of a text."""
    pieces = F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda piece: F.xxhash64(F.rtrim(piece))))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit("check"))


def _cell(digest: Column, table: Column | int, cells: Column) -> Column:
    """The digest's cell in a table; cells of table t are numbered from t * cells."""
    table = F.lit(table) if isinstance(table, int) else table
    return (table * cells + F.pmod(F.xxhash64(digest, table), cells)).cast("int")


def sketches(sets: DataFrame, keys: list[str], sides: list[str], cells: Column) -> DataFrame:
    """Non-empty cells of the sketches of several digest arrays of each row, with ``cells`` in each of their tables.

    Returns ``keys``, ``cell`` and for each side ``<side>_count``, ``<side>_digest`` and ``<side>_check``.
    """
    # Plain numbers are exploded, never structs, so that the whole step compiles.
    digests = reduce(lambda rest, n: F.when(F.col("side") == n, F.col(sides[n])).otherwise(rest),
                     range(len(sides) - 1), F.col(sides[-1]))
    rows = (sets.select(*keys, *sides, F.explode(F.array(*map(F.lit, range(len(sides))))).alias("side"))
            .select(*keys, "side", F.explode(digests).alias("digest"))
            .select("*", F.explode(F.array(*map(F.lit, range(TABLES)))).alias("table"))
            .select(*keys, "side", "digest", _check(F.col("digest")).alias("check"),
                    _cell(F.col("digest"), F.col("table"), cells).alias("cell")))
    sums = []
    for n, side in enumerate(sides):
        own = F.col("side") == n
        sums += [F.count(F.when(own, 1)).alias(f"{side}_count"),
                 F.coalesce(F.bit_xor(F.when(own, F.col("digest"))), F.lit(0)).alias(f"{side}_digest"),
                 F.coalesce(F.bit_xor(F.when(own, F.col("check"))), F.lit(0)).alias(f"{side}_check")]
    return rows.groupBy(*keys, "cell").agg(*sums)


def subtract(cells: DataFrame, keys: list[str], left: str, right: str) -> DataFrame:
    """Cells of the left sketch without what the right one also holds."""
    return cells.select(
        *keys, "cell", (F.col(f"{left}_count") - F.col(f"{right}_count")).alias("count"),
        F.col(f"{left}_digest").bitwiseXOR(F.col(f"{right}_digest")).alias("digest"),
        F.col(f"{left}_check").bitwiseXOR(F.col(f"{right}_check")).alias("check"))


def peel(difference: DataFrame, keys: list[str], cells: Column, listed: Column) -> DataFrame:
    """Recover the digests in subtracted sketches.

    Each step takes what the cells of one table reveal out of all tables, as no digest is
    twice in the same table. Returns ``keys``, how many digests were recovered (``differing``), the digests ``only_left`` and
    ``only_right`` where ``listed``, a condition on the keys, holds, and ``left_over`` (cells that were
    not emptied). ``cells`` is a number or one of ``keys``.
    """
    filled = (F.col("count") != 0) | (F.col("digest") != 0) | (F.col("check") != 0)
    # What becomes of a cell: it stays, or its digest is recovered and leaves the tables with these numbers.
    stays, recovered = -1, -2
    rows = difference.where(filled).select(*keys, "cell", F.lit(None).cast("long").alias("found"), "count", "digest", "check")
    for step in range(ROUNDS * TABLES):
        table = step % TABLES
        single = (F.col("cell").between(table * cells, (table + 1) * cells - 1)
                  & (F.abs("count") == 1) & (F.col("check") == _check(F.col("digest"))))
        moves = F.when(single, F.array(*map(F.lit, [recovered, *(t for t in range(TABLES) if t != table)]))).otherwise(
            F.array(F.lit(stays)))
        move = F.col("move")
        # Recovered digests are counted under cell -1 if the left set has them and -2 if the right one has; listed ones keep rows of their own.
        rows = (rows.select("*", F.explode(moves).alias("move"))
                .select(*keys,
                        F.when(move == stays, F.col("cell")).when(move == recovered, F.when(F.col("count") == 1, -1).otherwise(-2))
                        .otherwise(_cell(F.col("digest"), move, cells)).alias("cell"),
                        F.when(move == stays, F.col("found")).when((move == recovered) & listed, F.col("digest")).alias("found"),
                        F.when(move == stays, F.col("count")).when(move == recovered, F.lit(1)).otherwise(-F.col("count")).alias("count"),
                        *(F.when(move == recovered, F.lit(0)).otherwise(F.col(c)).alias(c) for c in ("digest", "check")))
                .groupBy(*keys, "cell", "found")
                .agg(F.sum("count").alias("count"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check"))
                .where(filled))
    return rows.groupBy(*keys).agg(F.sum(F.when(F.col("cell") < 0, F.col("count")).otherwise(0)).alias("differing"),
                                   F.sort_array(F.collect_list(F.when(F.col("cell") == -1, F.col("found")))).alias("only_left"),
                                   F.sort_array(F.collect_list(F.when(F.col("cell") == -2, F.col("found")))).alias("only_right"),
                                   F.count(F.when(F.col("cell") >= 0, 1)).alias("left_over"))


def _likeness(left: str, right: str) -> Column:
    """Shared digests over all digests, from both numbers and those that differ; 1 for two empty texts."""
    total, differ = F.size(left) + F.size(right), F.coalesce("differing", F.lit(0))
    return F.when(total == 0, 1.0).otherwise((total - differ) / (total + differ))


def fingerprint(side: str) -> Column:
    """An aggregate that writes a sketch's non-empty cells as text."""
    part = F.concat_ws("", F.lpad(F.hex("cell"), 2, "0"), F.lpad(F.hex(f"{side}_count"), 8, "0"),
                       F.lpad(F.hex(f"{side}_digest"), 16, "0"))
    return F.array_join(F.array_sort(F.collect_list(F.when(F.col(f"{side}_count") > 0, part))), "")


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the document with the next doc_id; after the last comes the first.

    Documents are dealt into id ranges of about equal size. The first document of each range
    also visits the range before it, so no range has to see another. Rows without an id come
    first, and rows with equal ids are in the order of their texts.
    """
    place = F.coalesce("doc_id", F.lit(-(1 << 63)))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / ranges for k in range(1, ranges)] or [0.5]
    low, cuts = docs.select(place.alias("place")).agg(
        F.min("place"), F.percentile_approx("place", shares, 100 * ranges)).first()
    firsts = sorted({low, *(cuts or [])} - {None}) or [0]
    own = F.size(F.filter(F.array(*map(F.lit, firsts)), lambda first: first <= place))
    before = F.when(own > 1, own - 1).otherwise(len(firsts))
    stays = F.struct(own.alias("range"), F.lit(False).alias("visits"))
    visits = F.struct(before.alias("range"), F.lit(True).alias("visits"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.explode(
        F.when(place.isin(firsts), F.array(stays, visits)).otherwise(F.array(stays))).alias("at"))
    order = Window.partitionBy("range").orderBy("visits", "doc_id", "text")
    return (rows.select("doc_id", "text", "at.*")
            .withColumn("next_text", F.lead("text").over(order)).withColumn("number", F.row_number().over(order))
            .where("not visits").drop("visits"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited form, and compare them with each other and the next text.

    The edited form has its last quarter replaced by as many first characters of the next document.
    Reads ``doc_id`` and ``text``; other columns are ignored, and a missing text counts as empty. Every row gives a row,
    repeated ones too. Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next`` (the shares of pieces in common), and the digests of the pieces that the edit ``removed`` and ``added``.
    """
    spark, keys = docs.sparkSession, ["range", "number"]
    work = new_run_dir(spark, "fingerprints")
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - quarter),
                      F.substring("next_text", F.lit(1), quarter))
    texts = with_next_text(docs).withColumn("edited_text", edited)
    sets = materialize(texts.select(
        *keys, "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"),
        *(paragraph_digests(F.col(text)).alias(side)
          for side, text in (("own", "text"), ("edited", "edited_text"), ("following", "next_text")))), f"{work}/sets")
    base = sketches(sets.repartition(*keys), keys, ["own", "edited"], F.lit(CELLS))
    prints = base.groupBy(*keys).agg(fingerprint("own").alias("fingerprint"),
                                     fingerprint("edited").alias("edited_fingerprint"))
    is_edit = F.col("is_edit")
    pairs = (sets.select(*keys, "own", "edited", "following", F.explode(F.array(F.lit(True), F.lit(False))).alias("is_edit"))
             .select(*keys, "is_edit", "own", F.when(is_edit, F.col("edited")).otherwise(F.col("following")).alias("other")))
    # An edit changes a quarter of the text, while the next text may have nothing in common.
    nearness = compare_sets(pairs, [*keys, "is_edit"], f"{work}/likeness", is_edit, F.when(is_edit, 0.3).otherwise(1.0)).groupBy(*keys).agg(
        F.max(F.when(is_edit, F.col("likeness"))).alias("near_edited"), F.max(F.when(~is_edit, F.col("likeness"))).alias("near_next"),
        *(F.max(F.when(is_edit, F.col(side))).alias(name) for side, name in (("only_left", "removed"), ("only_right", "added"))))
    out = sets.join(prints, keys, "left").join(nearness, keys)
    return out.select("doc_id", "n_chars", "edited_sha256", F.coalesce("fingerprint", F.lit("")).alias("fingerprint"),
                      F.coalesce("edited_fingerprint", F.lit("")).alias("edited_fingerprint"), "near_edited", "near_next", "removed", "added")


def _parts(rows: DataFrame, cells: Column) -> int:
    """In how many parts to sketch these rows, so that the cells of one part stay small in memory however many rows there are."""
    total = rows.agg(F.sum(cells.cast("long"))).first()[0] or 0
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // PART_CELLS))


def compare_sets(pairs: DataFrame, keys: list[str], work: str, listed: Column | None = None,
                 expected: Column | None = None) -> DataFrame:
    """Compare the digest arrays ``own`` and ``other`` of each row through their subtracted sketches.

    A sketch has room for the ``expected`` share of the digests to differ, all of them by default. Pairs that do not peel are
    retried with larger ones until all have peeled. Returns ``keys``, ``likeness``, and the digests ``only_left`` (in ``own``) and ``only_right`` (in ``other``).
    Where ``listed``, a condition on the keys, is given and false, these two are NULL and only the likeness is kept.
    """
    listed = F.lit(True) if listed is None else listed
    done, step, sized = [], 0, [*keys, "cells"]
    room = (F.size("own") + F.size("other")) * (F.lit(1.0) if expected is None else expected) * ROOM
    pairs = pairs.withColumn("cells", F.greatest(F.lit(CELLS), F.ceil(room).cast("int")))
    none = F.array().cast("array<long>")
    while True:
        spread = pairs.repartition(_parts(pairs, F.col("cells")), *keys)
        peeled = peel(subtract(sketches(spread, sized, ["own", "other"], F.col("cells")), sized, "own", "other"),
                      sized, F.col("cells"), listed)
        failed = F.coalesce("left_over", F.lit(0)) > 0
        tried = materialize(
            spread.join(peeled, sized, "left")
            .withColumns({side: F.coalesce(side, none) for side in ("only_left", "only_right")})
            .select(*sized, _likeness("own", "other").alias("likeness"), failed.alias("failed"),
                    *(F.when(failed, F.col(side)).alias(side) for side in ("own", "other")),
                    *(F.when(~failed & listed, F.col(side)).alias(side) for side in ("only_left", "only_right"))), f"{work}-{step}")
        done.append(tried.where("not failed").select(*keys, "likeness", "only_left", "only_right"))
        pairs = tried.where("failed").select(*keys, "own", "other", (F.col("cells") * GROWTH).alias("cells"))
        step += 1
        if pairs.isEmpty():
            return reduce(DataFrame.union, done)


def fingerprint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the documents table and its edited texts."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))
