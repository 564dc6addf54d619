"""Write operations on the federation's records, and the business rules they trigger."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from rookledger.functions.periods import DEFAULT_AS_OF
from rookledger.operators import edits, imports, quality, rules
from rookledger.operators.keyed import join_known_players, skew_join
from rookledger.schemas import RECORD_SCHEMAS, conform_to_schema
from rookledger.session import run_concurrently
from rookledger.sources.database import Database
from rookledger.sources.scratch import materialize


class Federation:
    """Applies change feeds to a database. Nothing is published until ``db.commit()``.

    Each operation sees the writes of earlier ones. Processing is idempotent: feed rows are logged
    in the same commit as their changes and logged rows are skipped, so a feed can be replayed,
    with or without additional rows.

    Late-arriving rows of a rejected batch are also rejected. If only a late row is invalid, the
    batch is rejected from then on, but rows stored by earlier runs are not rolled back.
    """

    def __init__(self, db: Database, as_of: datetime = DEFAULT_AS_OF):
        self.db = db
        self.as_of = as_of

    def add_players(self, requests: DataFrame) -> DataFrame:
        """Insert players from valid 'add_player' batches and return the new rows."""
        validated = materialize(self._judge_players(requests))
        return self._logged(
            validated, self.db.append, "players", edits.build_player_rows(validated)
        )

    def add_tournaments(self, requests: DataFrame) -> DataFrame:
        """Insert tournaments from valid 'add_tournament' batches and return the new rows."""
        validated = materialize(self._judge_tournaments(requests))
        new_tournaments = edits.build_tournament_rows(
            validated, self.db.table("tournaments")
        )
        return self._logged(validated, self.db.append, "tournaments", new_tournaments)

    def rejected_batches(self, requests: DataFrame) -> DataFrame:
        """Return the insert batches that were or would be rejected, without modifying any table."""
        log = self.db.table("request_log")
        validated = self._judge_players(requests).union(
            self._judge_tournaments(requests)
        )
        return edits.rejected_batches(log.union(validated.select(*log.columns)))

    def seed_top_players(self, requests: DataFrame, num_seeds: int = 8) -> DataFrame:
        """Register the top players for each 'enter_top_players' request and return the new rows."""
        pending = self._pending(requests, "enter_top_players")
        registrations = edits.build_top_player_registrations(
            pending, self.db.table("players"), num_seeds
        )
        return self._logged(pending, self.db.append, "registrations", registrations)

    def adjust_ratings(self, requests: DataFrame) -> DataFrame:
        """Apply the 'adjust_rating' deltas and return all players with their ``old_rating``."""
        pending = self._pending(requests, "adjust_rating")
        apply_deltas = partial(edits.adjust_ratings, requests=pending)
        adjusted = apply_deltas(self.db.table("players"))
        self._logged(
            pending,
            self.db.update,
            "players",
            pending.select("player_id"),
            apply_deltas,
        )
        return adjusted

    def withdraw(self, requests: DataFrame) -> None:
        """Delete the registrations matching 'withdraw' requests. Games are not deleted."""
        pending = self._pending(requests, "withdraw")
        registration_keys = pending.select("tournament_id", "player_id")
        self._logged(pending, self.db.delete, "registrations", registration_keys)

    def delete_tournaments(self, requests: DataFrame) -> DataFrame:
        """Delete the requested tournaments, but not their games, and return the new audit rows."""
        pending = self._pending(requests, "delete_tournament")
        ids = self._targets(pending, "tournaments", "tournament_id")
        audit_rows, *_ = run_concurrently(
            self.db.spark,
            partial(self._audit, ids),
            partial(self.db.delete, "tournaments", ids),
            partial(self.db.append, "request_log", pending),
        )
        return audit_rows

    def cascade_delete(self, requests: DataFrame) -> DataFrame:
        """Delete the requested tournaments and players, and all rows that reference them.

        Returns the table name, ids and ``cause`` of every deleted row.
        """
        tournament_requests = self._pending(requests, "delete_tournament")
        player_requests = self._pending(requests, "delete_player")
        tournament_ids, player_ids = run_concurrently(
            self.db.spark,
            partial(self._targets, tournament_requests, "tournaments", "tournament_id"),
            partial(self._targets, player_requests, "players", "player_id"),
        )

        def delete_from(table: str) -> DataFrame:
            def with_cause(df: DataFrame) -> DataFrame:
                return edits.with_deletion_cause(table, df, tournament_ids, player_ids)

            def find_deletions(df: DataFrame) -> DataFrame:
                return with_cause(df).filter("cause IS NOT NULL")

            report = find_deletions(self.db.table(table)).withColumn(
                "table_name", lit(table)
            )
            self.db.rewrite(
                table, find_deletions, lambda df: with_cause(df).filter("cause IS NULL")
            )
            return report

        _, _, *reports = run_concurrently(
            self.db.spark,
            partial(self._audit, tournament_ids),
            partial(
                self.db.append,
                "request_log",
                tournament_requests.union(player_requests),
            ),
            *[partial(delete_from, table) for table in RECORD_SCHEMAS],
        )
        deleted_rows = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), reports
        )
        return deleted_rows.select(
            "table_name", "tournament_id", "player_id", "game_id", "cause"
        )

    def purge_orphans(self) -> DataFrame:
        """Return players with no rating history or games, deleting the confirmed orphans."""
        tables = self.db.tables("players", "rankings", "games")
        orphans = materialize(quality.orphan_players(*tables))
        ids_to_delete = orphans.filter("deleted").select("player_id")
        if not ids_to_delete.isEmpty():
            self.db.delete("players", ids_to_delete)
        return orphans

    def record_games(self, submissions: DataFrame) -> DataFrame:
        """Insert games from batches whose players are all registered, then archive the month.

        Returns the status of every previously unprocessed submission.
        """
        pending = self._unlogged(
            conform_to_schema(submissions, "game_submissions"), "submission_log"
        )
        tables = self.db.tables("submission_log", "registrations", "games")
        logged = self.db.append(
            "submission_log", rules.validate_submissions(pending, *tables)
        )
        if not logged.filter(col("status") == rules.RECORDED).isEmpty():
            append_games = partial(
                self.db.append, "games", rules.get_recorded_games(logged, pending)
            )
            run_concurrently(self.db.spark, append_games, self.archive_month)
        return logged

    def archive_month(self) -> DataFrame:
        """Snapshot ratings for players with no history row this month and return the new rows."""
        snapshot = rules.build_month_snapshot(
            *self.db.tables("players", "rankings"), self.as_of
        )
        return self.db.append("rankings", snapshot)

    def insert_listed_players(self, players_import: DataFrame) -> DataFrame:
        """Insert and return the new players in the import. Existing players are not updated."""
        new_players = imports.new_players(self.db.table("players"), players_import)
        return self.db.append("players", new_players)

    def merge_rankings(self, rankings_import: DataFrame) -> DataFrame:
        """Backfill months missing from the rating history and return the new rows."""
        rankings, players = self.db.tables("rankings", "players")
        return self.db.append(
            "rankings", imports.new_history(rankings, rankings_import, players)
        )

    def record_ratings(
        self, rankings_import: DataFrame, known_only: bool = False
    ) -> DataFrame:
        """Append incoming ratings to the history and update each player to their latest rating.

        With ``known_only``, rows for unknown players are deferred to a later run. Returns
        all players with ``old_rating``, ``applied_arrival_no`` and ``history_added``.
        """
        players, rankings = self.db.tables("players", "rankings")
        incoming = self._unlogged(
            imports.dated_arrivals(rankings_import), "arrival_log"
        )
        if known_only:
            incoming = join_known_players(incoming, players)
        updates, *_ = run_concurrently(
            self.db.spark,
            partial(materialize, imports.get_rating_updates(incoming, rankings)),
            partial(self.db.append, "rankings", incoming),
            partial(self.db.append, "arrival_log", incoming),
        )
        updated_players = imports.set_ratings(
            players.withColumn("old_rating", col("rating")), updates
        )
        apply_updates = partial(imports.set_ratings, ratings=updates)
        self.db.update("players", updates.select("player_id"), apply_updates)
        added_counts = incoming.groupBy("player_id").agg(
            count("*").alias("history_added")
        )
        return updated_players.join(added_counts, "player_id", "left").fillna(
            0, ["history_added"]
        )

    def _unlogged(self, feed: DataFrame, log_table: str) -> DataFrame:
        """Return feed rows not yet logged, using the log's first column as the join key."""
        logged = self.db.table(log_table)
        join_keys = logged.columns[:1]
        return skew_join(feed, logged.select(*join_keys), join_keys, "left_anti")

    def _pending(self, requests: DataFrame, kind: str) -> DataFrame:
        matching = conform_to_schema(requests, "change_requests").filter(
            col("kind") == kind
        )
        return self._unlogged(matching, "request_log")

    def _judge_players(self, requests: DataFrame) -> DataFrame:
        pending_and_logged = self._new_and_old(requests, "add_player")
        return edits.validate_new_players(*pending_and_logged, self.db.table("players"))

    def _judge_tournaments(self, requests: DataFrame) -> DataFrame:
        pending_and_logged = self._new_and_old(requests, "add_tournament")
        return edits.validate_new_tournaments(
            *pending_and_logged, self.db.table("tournaments")
        )

    def _new_and_old(
        self, requests: DataFrame, kind: str
    ) -> tuple[DataFrame, DataFrame]:
        log = self.db.table("request_log")
        return self._pending(requests, kind), log.filter(col("kind") == kind)

    def _logged(self, requests: DataFrame, write_fn, *args):
        """Run ``write_fn`` and concurrently append its requests to the request log."""
        log_requests = partial(self.db.append, "request_log", requests)
        return run_concurrently(self.db.spark, partial(write_fn, *args), log_requests)[
            0
        ]

    def _targets(self, requests: DataFrame, table: str, key: str) -> DataFrame:
        return materialize(edits.find_existing_ids(requests, self.db.table(table), key))

    def _audit(self, tournament_ids: DataFrame) -> DataFrame:
        audit_rows = rules.build_audit_rows(
            tournament_ids, self.db.table("deletions_log"), self.as_of
        )
        return self.db.append("deletions_log", audit_rows)
