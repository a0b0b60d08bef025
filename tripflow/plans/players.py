"""Player profiles: keep the latest fetch of each player, then count players per name.

Profiles are fetched repeatedly, so one player has several records; the
players table keeps the latest record per handle under a total order. The
per-name counts are checked after every write with the project's declared
checks.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import checks as C
from tripflow.operators.dedup import keep_first
from tripflow.operators.history import periods
from tripflow.operators.writers import Warehouse, replace_table
from tripflow.sources.tables import read_table

log = logging.getLogger(__name__)

PLAYER_COLUMNS = ("player_key", "name", "title", "country", "followers", "rating", "status",
                  "joined_at", "fetched_at")


def _preferred_first() -> list[Column]:
    """Which of several records fetched at one time counts."""
    return [F.col("followers").desc_nulls_last(), F.col("rating").desc_nulls_last(),
            *[F.col(c).asc_nulls_last() for c in ("name", "title", "country", "status", "joined_at")]]


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """One record per exact ``player_key``: latest fetch, then a fixed tie order."""
    order = [F.col("fetched_at").desc_nulls_last(), *_preferred_first()]
    return keep_first(profiles, ["player_key"], order).select(*PLAYER_COLUMNS)


def profile_history(profiles: DataFrame) -> DataFrame:
    """Periods during which a player's name, title, country and status stayed the same."""
    fetches = keep_first(profiles, ["player_key", "fetched_at"], _preferred_first())
    return periods(fetches, "player_key", "fetched_at", ["name", "title", "country", "status"])


PROFILE_JSON = ("player_key string, name string, title string, country string, "
                "followers bigint, rating bigint, status string, joined_at timestamp_ntz, "
                "fetched_at timestamp_ntz")


def profiles_from_responses(responses: DataFrame) -> DataFrame:
    """Profile records parsed from fetched JSON bodies (failed fetches dropped)."""
    parsed = (responses.where(F.col("status") == "ok")
              .select(F.from_json("body", PROFILE_JSON).alias("p")))
    return parsed.where(F.col("p").isNotNull()).select("p.*")


def ingest_player_profiles(wh: Warehouse, profiles: DataFrame) -> DataFrame:
    """Replace the players table by the latest record of each player."""
    return replace_table(wh, "players", latest_profiles(profiles))


def player_stats(players: DataFrame) -> DataFrame:
    """Players per exact name; NULL names form one group."""
    return players.groupBy("name").agg(F.count(F.lit(1)).alias("player_count"))


def player_stats_checks(stats: DataFrame) -> DataFrame:
    """The five declared checks of the per-name counts."""
    return C.run_column_checks(stats, "player_stats", [
        C.not_null("name"), C.unique("name"), C.not_null("player_count"),
        C.positive("player_count"), C.row_count_above(1, "row_count_greater_than_one")])


def build_player_stats(wh: Warehouse, players: DataFrame, enforce: bool = True
                       ) -> tuple[DataFrame, DataFrame]:
    """Replace the stats table and run its checks; returns (table, check report).

    With ``enforce`` a failed check raises after the report is written.
    """
    stored = replace_table(wh, "player_stats", player_stats(players))
    report = replace_table(wh, "player_stats_checks", player_stats_checks(stored))
    failures = C.failed_checks(report)
    if failures:
        log.error("player_stats checks failed: %s", "; ".join(failures))
        if enforce:
            raise C.DataQualityError("; ".join(failures))
    return stored, report


def ingest_player_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse.for_run(spark, "players")
    return ingest_player_profiles(wh, read_table(spark, data_dir, "player_profiles"))


def player_profile_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history of the fetched player profiles."""
    wh = Warehouse.for_run(spark, "player_history")
    return replace_table(wh, "player_profile_history", profile_history(read_table(spark, data_dir, "player_profiles")))


def player_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-name counts of the players table; the check report records any failure."""
    wh = Warehouse.for_run(spark, "player_stats")
    players = ingest_player_profiles(wh, read_table(spark, data_dir, "player_profiles"))
    stored, _ = build_player_stats(wh, players, enforce=False)
    return stored


# Latest profile per player, as DuckDB SQL.
LATEST_PROFILES_SQL = """
SELECT player_key, name, title, country, followers, rating, status, joined_at, fetched_at
FROM player_profiles
QUALIFY row_number() OVER (PARTITION BY player_key
  ORDER BY fetched_at DESC NULLS LAST, followers DESC NULLS LAST, rating DESC NULLS LAST,
           name ASC NULLS LAST, title ASC NULLS LAST, country ASC NULLS LAST,
           status ASC NULLS LAST, joined_at ASC NULLS LAST) = 1
"""

PLAYER_STATS_SQL = f"""
SELECT name, COUNT(*) AS player_count FROM ({LATEST_PROFILES_SQL}) GROUP BY name
"""

PLAYER_PROFILE_HISTORY_SQL = """
WITH fetches AS (
  SELECT * FROM player_profiles QUALIFY row_number() OVER (PARTITION BY player_key, fetched_at
    ORDER BY followers DESC NULLS LAST, rating DESC NULLS LAST, name NULLS LAST, title NULLS LAST, country NULLS LAST,
             status NULLS LAST, joined_at NULLS LAST) = 1),
starts AS (
  SELECT * FROM fetches WINDOW w AS (PARTITION BY player_key ORDER BY fetched_at)
  QUALIFY row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w OR title IS DISTINCT FROM lag(title) OVER w
    OR country IS DISTINCT FROM lag(country) OVER w OR status IS DISTINCT FROM lag(status) OVER w)
SELECT player_key, fetched_at AS valid_from, lead(fetched_at) OVER p AS valid_to, name, title, country, status,
       lead(fetched_at) OVER p IS NULL AS is_current
FROM starts WINDOW p AS (PARTITION BY player_key ORDER BY fetched_at)
"""
