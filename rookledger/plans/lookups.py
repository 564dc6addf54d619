"""Common point lookups for a single tournament, player or pair."""

import logging
from datetime import datetime
from functools import reduce
from threading import Event, Lock, Thread
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rookledger.functions.periods import DEFAULT_AS_OF
from rookledger.operators import games, standings
from rookledger.plans.maintenance import record_games
from rookledger.plans.views import publish_views, refresh_views
from rookledger.session import create_isolated_session
from rookledger.sources.database import Database
from rookledger.sources.scratch import cleaning_up

_log = logging.getLogger(__name__)

POLL_SECONDS = 1.0

_RESULT_COLUMNS = [
    "moment",
    "lookup",
    "tournament_id",
    "player_id",
    "opponent_id",
    "name",
    "pts",
    "sb_score",
    "classement",
    "wins",
    "draws",
    "losses",
    "last5_results",
]


class DatabaseReader:
    """A long-lived database reader that always queries the latest commit.

    Creating a reader publishes the views in the session. Each call first checks for a newer commit,
    which costs one file system request. For callers that query the views through ``spark.sql``, a
    background thread runs the same check every ``poll_seconds`` until the reader is closed.

    Each result reads a snapshot of a single commit and is unaffected by later commits.
    """

    def __init__(
        self,
        db: Database,
        as_of: datetime = DEFAULT_AS_OF,
        poll_seconds: float = POLL_SECONDS,
    ):
        self._db = db
        self._lock = Lock()
        self._closed = Event()
        publish_views(db, as_of)
        self._watcher = Thread(target=self._watch, args=[poll_seconds], daemon=True)
        self._watcher.start()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def close(self) -> None:
        """Stop polling for commits from other processes. The views remain registered."""
        self._closed.set()
        self._watcher.join()

    def standings(self, tournament_id: int) -> DataFrame:
        """Return a tournament's standings."""
        return standings.tournament_standings(
            *self.tables("games", "players"), tournament_id
        )

    def score(self, player_id: int) -> DataFrame:
        """Return a known player's wins, draws and losses."""
        return games.player_score(*self.tables("games", "players"), player_id)

    def form(self, player_id: int) -> DataFrame:
        """Return the name and last five results of a known player with at least one game."""
        return games.get_player_form(*self.tables("games", "players"), player_id)

    def pair(self, player_id: int, opponent_id: int) -> DataFrame:
        """Return the head-to-head record of two opponents, given in either order."""
        return games.head_to_head(*self.tables("games"), (player_id, opponent_id))

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement against the views."""
        with self._lock:
            self._catch_up()
            return self._db.spark.sql(statement)

    def tables(self, *names: str) -> list[DataFrame]:
        """Return the named tables, all from the same commit."""
        with self._lock:
            self._catch_up()
            return self._db.tables(*names)

    def _catch_up(self) -> None:
        self._db.catch_up()
        refresh_views(self._db)

    def _watch(self, poll_seconds: float) -> None:
        while not self._closed.wait(poll_seconds):
            try:
                self.tables()
            except Exception as error:
                _log.warning(
                    "cannot follow %s just now: %s", self._db.folder.path, error
                )


def answer_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tournament_id: int = 1,
    player_id: int = 119,
    pair: tuple[int, int] = (119, 190),
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Look up a tournament, a player and a pair, before and after submitted games are recorded.

    A separate session records the games, and the reader is not reopened. All results are unioned
    into one DataFrame, with nulls in columns that do not apply to a ``lookup``. A pair's wins and
    losses are those of the player with the lower id.
    """

    def run_lookups(reader: DatabaseReader, phase: str) -> list[DataFrame]:
        player_id_col = lit(player_id).cast("bigint")
        results = {
            "standings": reader.standings(tournament_id),
            "score": reader.score(player_id),
            "form": reader.form(player_id).withColumn("player_id", player_id_col),
            "pair": reader.pair(*pair).toDF(
                "player_id", "opponent_id", "wins", "draws", "losses"
            ),
        }
        return [
            df.withColumns({"moment": lit(phase), "lookup": lit(lookup)})
            for lookup, df in results.items()
        ]

    db = Database.for_output(spark, output_dir, data_dir)
    with DatabaseReader(db, as_of) as reader:
        before = run_lookups(reader, "before")
        with cleaning_up():
            record_games(
                create_isolated_session(spark), data_dir, db.folder.path, as_of
            )
        after = run_lookups(reader, "after")
    return reduce(lambda acc, df: acc.unionByName(df, True), [*before, *after]).select(
        *_RESULT_COLUMNS
    )


def cluster_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the games table clustered by tournament, so lookups benefit from data skipping.

    Loads already cluster games, so this is for games supplied as plain Parquet files or written in
    many separate appends. No rows are changed or marked as new. Returns the clustered games.
    """
    db = Database.for_output(spark, output_dir, data_dir)
    clustered = db.replace("games", db.table("games"), are_new=False)
    db.commit()
    return clustered
