"""End-to-end pipelines: all pending maintenance, alone or followed by all reports."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from rookledger.federation import Federation
from rookledger.functions.periods import DEFAULT_AS_OF
from rookledger.operators import games, history, players, standings
from rookledger.operators.edits import rejected_batches
from rookledger.plans.maintenance import changing
from rookledger.session import run_concurrently
from rookledger.sources import scratch


def apply_change_script(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply all pending inserts, registrations, games, corrections, withdrawals and deletions.

    The seven steps are committed atomically. Returns the changed and resulting row counts per
    step and table. Rejections are written to ``rejected_batches`` and ``submission_log``.
    """
    with changing(spark, data_dir, output_dir, as_of) as (federation, _):
        return _apply_changes(federation)


def run_query_script(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Apply pending changes, archive the month, purge orphans and write all standard reports.

    Each section sees the changes made by earlier sections, and everything is committed atomically.
    Each report is written to the table ``report_<name>``. Returns the reports with row counts.
    """
    with changing(spark, data_dir, output_dir, as_of) as (
        federation,
        db,
    ), scratch.cleaning_up():
        reports = [
            (section, f"report_{name}", df)
            for section, section_reports in _run_sections(federation)
            for name, df in section_reports.items()
        ]
        run_concurrently(
            spark, *[partial(db.replace, table, df) for _, table, df in reports]
        )
    report_counts = [
        db.table(table).selectExpr(
            f"{step} AS step",
            f"'{section}' AS section",
            f"'{table}' AS table_name",
            "count(*) AS nb",
        )
        for step, (section, table, _) in enumerate(reports, start=1)
    ]
    return reduce(DataFrame.union, report_counts)


def _apply_changes(federation: Federation) -> DataFrame:
    db, summary = federation.db, []
    requests, submissions = db.tables("change_requests", "game_submissions")

    @contextmanager
    def track_step(step: int, *tables: str) -> Iterator[None]:
        """Record row counts for an insert-only or delete-only step."""
        snapshots = db.tables(*tables)
        yield
        for table, before in zip(tables, snapshots):
            summary.append(
                _build_summary_row(
                    step, table, db.table(table), before, "abs(after - other)"
                )
            )

    with track_step(1, "players"):
        federation.add_players(requests)
    with track_step(2, "tournaments"):
        federation.add_tournaments(requests)
    with track_step(3, "registrations"):
        federation.seed_top_players(requests)
    with track_step(4, "games", "rankings"):
        federation.record_games(submissions)
    adjusted = federation.adjust_ratings(requests).filter("rating != old_rating")
    summary.append(
        _build_summary_row(5, "players", db.table("players"), adjusted, "other")
    )
    with track_step(6, "registrations"):
        federation.withdraw(requests)
    with track_step(7, "tournaments", "deletions_log"):
        federation.delete_tournaments(requests)
    db.replace("rejected_batches", rejected_batches(db.table("request_log")))
    return reduce(DataFrame.union, summary)


def _build_summary_row(
    step: int, table: str, after: DataFrame, other: DataFrame, changed_expr: str
) -> DataFrame:
    """Lazily build a step's summary row. ``changed_expr`` is SQL over the two row counts."""
    counts = (
        after.selectExpr("true AS is_after")
        .union(other.selectExpr("false"))
        .selectExpr("count_if(is_after) AS after", "count_if(NOT is_after) AS other")
    )
    return counts.select(
        lit(step).alias("step"),
        lit(table).alias("table_name"),
        expr(changed_expr).alias("rows_changed"),
        col("after").alias("rows_after"),
    )


def _run_sections(federation: Federation) -> Iterator[tuple[str, dict[str, DataFrame]]]:
    """Apply the script's changes in order, yielding each section's reports.

    Each report reads the table snapshots it was built from, regardless of when it is evaluated.
    """
    db, as_of = federation.db, federation.as_of
    yield "changes", {"changes": _apply_changes(federation)}

    players_df, games_df, rankings_df = db.tables("players", "games", "rankings")
    yield "leaderboards", {
        "top_players": players.top_players(players_df),
        "top_women": players.top_players(players_df, gender=players.WOMAN),
        "top_men": players.top_players(players_df, gender=players.MAN),
        "top_juniors": players.top_juniors(players_df, as_of),
        "top_blitz": players.get_speed_leaderboard(players_df, "elo_blitz", limit=10),
        "top_rapid": players.get_speed_leaderboard(players_df, "elo_rapid", limit=10),
    }
    yield "statistics", {
        "title_counts": players.title_counts(players_df),
        "average_age": players.average_age(players_df, as_of),
        "result_distribution": games.result_distribution(games_df),
        "country_average": players.country_average(players_df),
        "strong_countries": players.strong_countries(players_df),
        "rating_percentile": players.rating_percentile(players_df),
        "player_score": games.player_score(games_df, players_df),
        "tournament_performance": standings.tournament_performance(
            games_df, players_df
        ),
        "top_tournament_performers": standings.top_tournament_performers(
            games_df, players_df
        ),
    }
    recent_df = scratch.materialize(history.prefilter_latest_rankings(rankings_df))
    yield "latest", {
        "latest_rankings": history.latest_rankings(recent_df),
        "top_latest_ratings": history.top_latest_ratings(recent_df, players_df),
    }
    yield "archive", {"archived_ratings": federation.archive_month()}

    rankings_df = db.table("rankings")
    ranked_df = history.compute_monthly_ranks(rankings_df, players_df)
    yield "movers", {
        "rating_diff": history.rating_diff(rankings_df, players_df),
        "rank_diff": history.rank_diff(ranked_df, players_df, rankings=rankings_df),
        "big_movers": history.big_movers(ranked_df, players_df),
    }
    yield "purge", {"orphan_players": federation.purge_orphans()}

    players_df = db.table("players")
    yield "analyses", {
        "tournament_standings": standings.tournament_standings(games_df, players_df),
        "head_to_head": games.head_to_head(games_df),
        "yearly_progress": history.yearly_progress(rankings_df),
        "top_yearly_progress": history.top_yearly_progress(
            rankings_df, players_df, as_of.year
        ),
        "country_leaders": players.country_leaders(players_df),
        "top_country_leaders": players.top_country_leaders(players_df),
        "recent_form": games.recent_form(games_df),
        "age_buckets": players.age_buckets(players_df, as_of),
    }
