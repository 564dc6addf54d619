"""Test that streams reach the same final state regardless of input order, batching or restarts."""

import os
import random
import re
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rookledger.catalog import discover_jobs
from rookledger.definitions import load_sql
from rookledger.operators.standings import (
    compute_pair_totals,
    update_scores,
    compute_tournament_scores,
)
from rookledger.plans.games import recent_form
from rookledger.plans.loading import load_games, rebuild_tables
from rookledger.plans.lookups import cluster_games
from rookledger.plans.maintenance import cascade_delete, record_games, seed_top_players
from rookledger.plans.repair import enforce_constraints
from rookledger.sources.database import Database, read_table
from rookledger.sources.scratch import materialize
from rookledger.streaming import ratings, runner
from rookledger.streaming.games import stream_load_games, stream_recent_form
from rookledger.streaming.ratings import stream_archive_on_game, stream_current_rating
from rookledger.streaming.submissions import (
    stream_daily_results,
    stream_game_validation,
    stream_standings,
)
from tests.messy_federation import MIDNIGHT, generate_messy_tables
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    create_dataframe,
    get_physical_plan,
    make_rows,
    settings,
    collect_sorted_rows,
    write_tables,
)

FEED_BY_STREAM = {
    "stream_game_validation": "game_submissions",
    "stream_standings": "game_submissions",
    "stream_daily_results": "game_submissions",
    "stream_current_rating": "rankings_import",
    "stream_archive_on_game": "games",
    "stream_recent_form": "games",
    "stream_load_games": "csv_lines",
}

SUBMISSION_COLUMNS = (
    "submission_id batch_id submitted_at tournament_id white_id black_id result"
)


@contextmanager
def running(job, spark, *folders):
    """Run a streaming job in the background, yielding its query and a future for its result."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, *folders, every=0.2)
        while not spark.streams.active:
            assert not future.done(), future.result()
            time.sleep(0.2)
        (query,) = spark.streams.active
        try:
            yield query, future
        finally:
            query.stop()


@contextmanager
def watching(job, spark, *arguments):
    """Like ``running`` for a directory watcher, but yield a catch-up function and the future."""

    def get_watch_queries():
        return [
            query for query in spark.streams.active if query.name.endswith("/watch")
        ]

    def wait_until_caught_up():
        # The first call may return after a directory listing that started before the change.
        query.processAllAvailable()
        query.processAllAvailable()

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, *arguments, every=0.2)
        while not get_watch_queries():
            assert not future.done(), future.result()
            time.sleep(0.2)
        (query,) = get_watch_queries()
        try:
            wait_until_caught_up()
            yield wait_until_caught_up, future
        finally:
            query.stop()


def commit_rows(spark, db_dir, **tables):
    db = Database(spark, db_dir)
    for table, rows in tables.items():
        db.append(table, create_dataframe(spark, table, rows))
    db.commit()


def publish_and_process_file(query, data_dir, feed, rows, modified=None):
    """Atomically add a file to the feed and wait for the stream to commit a new micro-batch."""
    staging_dir = Path(data_dir).with_name("staging")
    commits_dir = Path(query.name.removeprefix("file:"), "commits")
    append_parquet_file(staging_dir, feed, rows)
    (file,) = (staging_dir / f"{feed}.parquet").iterdir()
    if modified:
        os.utime(file, (modified, modified))
    query.processAllAvailable()
    previous_commits = set(commits_dir.glob("[0-9]*"))
    file.rename(Path(data_dir, f"{feed}.parquet", file.name))
    deadline = time.monotonic() + 300
    while set(commits_dir.glob("[0-9]*")) == previous_commits:
        assert query.isActive and time.monotonic() < deadline
        query.processAllAvailable()


@pytest.mark.parametrize("name", FEED_BY_STREAM)
def test_restarts_and_late_files_do_not_affect_results(
    spark, tmp_path, stop_at_commit, name
):
    tables = generate_messy_tables(seed=2)
    feed = FEED_BY_STREAM[name]
    rows = tables.pop(feed)
    random.Random(3).shuffle(rows)
    data_dir = write_tables(tmp_path / "data", **tables)
    output_dir = str(tmp_path / "output")

    def run():
        return discover_jobs()[name](spark, data_dir, output_dir, files_per_batch=1)

    for part, failure_point in enumerate(["before", "after"]):
        append_parquet_file(data_dir, feed, rows[part::4])
        stop_at_commit[output_dir] = failure_point
        with pytest.raises(StreamingQueryException, match="stopped"):
            run()
    append_parquet_file(data_dir, feed, rows[2::4])
    assert_matches_sql(run(), load_sql(name), data_dir)
    append_parquet_file(data_dir, feed, rows[3::4])
    assert_matches_sql(run(), load_sql(name), data_dir)


def test_file_added_to_running_stream_is_validated_exactly_once(spark, tmp_path):
    first, second, third = ((n, n, MIDNIGHT, 30, 1, 2, "1-0") for n in (1, 2, 3))
    db_dir = write_tables(
        tmp_path / "db",
        players=make_rows("player_id name", (1, "Ada"), (2, "Bo")),
        registrations=make_rows("tournament_id player_id", (30, 1)),
        change_requests=make_rows(
            "request_id kind tournament_id", (1, "enter_top_players", 30)
        ),
    )
    with running(stream_game_validation, spark, db_dir, db_dir) as (query, future):
        publish_and_process_file(
            query, db_dir, "game_submissions", make_rows(SUBMISSION_COLUMNS, first)
        )
        assert read_table(spark, db_dir, "quarantined_submissions").count() == 1
        seed_top_players(spark, db_dir, db_dir)
        publish_and_process_file(
            query,
            db_dir,
            "game_submissions",
            make_rows(SUBMISSION_COLUMNS, first, second),
            modified=1e9,
        )
    expected_verdicts = [(1, "black_unregistered"), (2, "accepted")]
    assert (
        collect_sorted_rows(future.result(), "submission_id", "verdict")
        == expected_verdicts
    )

    append_parquet_file(
        db_dir, "game_submissions", make_rows(SUBMISSION_COLUMNS, second, third)
    )
    resumed = stream_game_validation(spark, db_dir, db_dir)
    assert collect_sorted_rows(resumed, "submission_id", "verdict") == [
        *expected_verdicts,
        (3, "accepted"),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "stream_standings",
        "stream_daily_results",
        "stream_current_rating",
        "stream_load_games",
    ],
)
def test_running_stream_matches_sql_definition(spark, tmp_path, name):
    tables = generate_messy_tables(seed=4)
    feed = FEED_BY_STREAM[name]
    rows = tables.pop(feed)
    data_dir = write_tables(tmp_path / "data", **tables)
    with running(discover_jobs()[name], spark, data_dir, str(tmp_path / "output")) as (
        query,
        future,
    ):
        for part in range(2):
            publish_and_process_file(query, data_dir, feed, rows[part::2])
    assert_matches_sql(future.result(), load_sql(name), data_dir)


@pytest.mark.parametrize("output", ["data", "output"])
def test_running_form_stream_reflects_new_files_commits_and_deletes(
    spark, tmp_path, output
):
    columns = "game_id tournament_id white_id black_id result"
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / output)
    write_tables(
        data_dir,
        tournaments=make_rows("tournament_id", (30,), (31,)),
        games=make_rows(columns, (5, 30, 1, 2, "1-0")),
        change_requests=make_rows(
            "request_id kind tournament_id", (1, "delete_tournament", 31)
        ),
    )
    append_parquet_file(
        tmp_path / "staging", "games", make_rows(columns, (2, 31, 2, 1, "1-0"))
    )
    (late_file,) = (tmp_path / "staging" / "games.parquet").iterdir()

    with watching(stream_recent_form, spark, data_dir, output_dir) as (
        wait_until_caught_up,
        future,
    ):

        def read_live_form():
            wait_until_caught_up()
            return collect_sorted_rows(
                read_table(spark, output_dir, "live_form"), "player_id", "last5_results"
            )

        assert read_live_form() == [(1, "W"), (2, "L")]
        late_file.rename(Path(data_dir, "games.parquet", late_file.name))
        assert read_live_form() == [(1, "WL"), (2, "LW")]
        commit_rows(spark, data_dir, games=make_rows(columns, (6, 30, 1, 2, "1/2-1/2")))
        assert read_live_form() == [(1, "DWL"), (2, "DLW")]
        cascade_delete(spark, data_dir, data_dir)
        assert read_live_form() == [(1, "DW"), (2, "DL")]
    expected = [(1, 2, 6, "DW"), (2, 2, 6, "DL")]
    for result in (future.result(), stream_recent_form(spark, data_dir, output_dir)):
        assert (
            collect_sorted_rows(
                result, "player_id", "nb", "last_game_id", "last5_results"
            )
            == expected
        )


def test_running_archive_stream_picks_up_new_players_and_month_rollover(
    spark, tmp_path, monkeypatch
):
    timestamps = [MIDNIGHT.replace(2030, 12, 31)]
    original_clock_from = ratings._clock_from

    def fake_clock_from(start):
        return (
            (lambda: timestamps[-1])
            if start == timestamps[0]
            else original_clock_from(start)
        )

    monkeypatch.setattr(ratings, "_clock_from", fake_clock_from)
    db_dir = write_tables(tmp_path, players=make_rows("player_id name", (1, "Ada")))
    watcher = watching(stream_archive_on_game, spark, db_dir, db_dir, timestamps[0])
    with watcher as (wait_until_caught_up, future):

        def commit_and_read_rankings(**tables):
            commit_rows(spark, db_dir, **tables)
            wait_until_caught_up()
            return collect_sorted_rows(
                read_table(spark, db_dir, "rankings"), "year", "month", "player_id"
            )

        december = [(2030, 12, 1), (2030, 12, 2)]
        assert commit_and_read_rankings(games=[{"game_id": 1}]) == december[:1]
        assert (
            commit_and_read_rankings(players=make_rows("player_id name", (2, "Bo")))
            == december[:1]
        )
        assert commit_and_read_rankings(games=[{"game_id": 2}]) == december
        timestamps.append(MIDNIGHT.replace(2031, 1, 1))
        assert commit_and_read_rankings(tournaments=[{"tournament_id": 30}]) == december
        assert commit_and_read_rankings(games=[{"game_id": 3}]) == [
            *december,
            (2031, 1, 1),
            (2031, 1, 2),
        ]
    assert collect_sorted_rows(future.result(), "player_id", "rank", "is_new") == [
        (1, 1, True),
        (2, 2, True),
    ]


def test_running_load_stream_ingests_raw_files_with_any_name(spark, tmp_path):
    games_dir = tmp_path / "delivery" / "games"
    output_dir = str(tmp_path / "output")
    games_dir.mkdir(parents=True)
    game_ids_by_file = {"b.csv": [1, 2], "a[1].csv": [2, 3], "c.csv": [3, 4]}
    with watching(stream_load_games, spark, str(games_dir.parent), output_dir) as (
        wait_until_caught_up,
        future,
    ):
        for name, game_ids in game_ids_by_file.items():
            # The header is a valid game row, so reading a file twice would show up in the output.
            lines = [
                f"{game_id},1,2025-01-01,1,2,{name},Blitz"
                for game_id in [99, *game_ids]
            ]
            (tmp_path / name).write_text("\n".join(lines))
            (tmp_path / name).rename(games_dir / name)
            wait_until_caught_up()
    expected = [(1, "b.csv"), (2, "a[1].csv"), (3, "a[1].csv"), (4, "c.csv")]
    assert collect_sorted_rows(future.result(), "game_id", "result") == expected


def test_watcher_stopped_mid_batch_exits_cleanly_without_data_loss(spark, tmp_path):
    tables = generate_messy_tables(seed=5)
    games = tables.pop("games")
    data_dir = write_tables(tmp_path / "data", **tables)
    output_dir = str(tmp_path / "output")
    with watching(stream_recent_form, spark, data_dir, output_dir) as (_, future):
        commit_rows(spark, data_dir, games=games)
        while not any(Path(output_dir).glob("streams/*/offsets/1")):
            assert not future.done(), future.result()
            time.sleep(0.05)
    committed = read_table(spark, output_dir, "live_form").drop("recent")
    assert (
        collect_sorted_rows(future.result()) == collect_sorted_rows(committed)
        and not spark.streams.active
    )
    expected = collect_sorted_rows(
        recent_form(spark, data_dir).filter("player_id IS NOT NULL")
    )
    resumed = stream_recent_form(spark, data_dir, output_dir)
    assert collect_sorted_rows(resumed, "player_id", "last5_results") == expected


@pytest.mark.parametrize("name", FEED_BY_STREAM)
def test_stream_requires_positive_trigger_interval(spark, messy_dir, name):
    with pytest.raises(ValueError, match="positive"):
        discover_jobs()[name](spark, messy_dir, every=0)


@pytest.mark.parametrize("later", [[], [(3, 3, MIDNIGHT, 31, 1, 2, "0-1")]])
def test_live_standings_drop_deleted_player(spark, tmp_path, later):
    submissions = [(1, 1, MIDNIGHT, 30, 1, 2, "1-0"), (2, 2, MIDNIGHT, 30, 2, 3, "1-0")]
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    write_tables(
        data_dir,
        players=make_rows("player_id name", (1, "Ada"), (2, "Bo"), (3, "Cy")),
        registrations=[
            {"tournament_id": t, "player_id": p} for t in (30, 31) for p in (1, 2, 3)
        ],
        games=make_rows(
            "game_id tournament_id white_id black_id result", (1, 30, 1, 3, "1-0")
        ),
        game_submissions=make_rows(SUBMISSION_COLUMNS, *submissions),
        change_requests=make_rows("request_id kind player_id", (1, "delete_player", 3)),
    )
    assert stream_standings(spark, data_dir, output_dir).count() == 3
    cascade_delete(spark, data_dir, data_dir)
    if later:
        append_parquet_file(
            data_dir, "game_submissions", make_rows(SUBMISSION_COLUMNS, *later)
        )
    stream_standings(spark, data_dir, output_dir)
    expected = [(30, 1, "Ada", 1, 0, 1), (30, 2, "Bo", 0, 0, 2)]
    expected += [(31, 1, "Ada", 0, 0, 2), (31, 2, "Bo", 1, 0, 1)] if later else []
    assert (
        collect_sorted_rows(read_table(spark, output_dir, "live_standings")) == expected
    )


def test_incremental_score_update_pushes_down_winner_filter(spark):
    players = spark.range(39).toDF("player_id")
    games = spark.range(1_601).selectExpr(
        "id",
        "1L AS tournament_id",
        "(id + 7) % 40 AS white_id",
        "id div 40 % 40 AS black_id",
        "if(id % 4 = 0, '1-0', elt(1 + pmod(hash(id), 3), '0-1', '0.5-0.5', '*')) AS result",
    )
    totals, delta = (
        materialize(compute_pair_totals(games.filter(x)))
        for x in ("id < 1600", "id = 1600")
    )
    scores = update_scores(
        delta, materialize(compute_tournament_scores(totals, players)), totals, players
    )
    totals_dir_name = Path(totals.inputFiles()[0]).parent.name
    plan = get_physical_plan(scores)
    white_scan, black_scan = re.findall(rf"{totals_dir_name}\]\n(.*)", plan)
    assert "EqualTo(black_id,7)" in white_scan and "EqualTo(white_id,7)" in black_scan
    assert collect_sorted_rows(scores) == collect_sorted_rows(
        compute_tournament_scores(compute_pair_totals(games), players)
    )


def test_only_new_games_trigger_monthly_archive_regardless_of_id(spark, tmp_path):
    game = {"tournament_id": 30, "white_id": 1, "black_id": 2, "result": "1-0"}
    db_dir = write_tables(
        tmp_path,
        players=make_rows("player_id name", (1, "Ada"), (2, "Bo")),
        tournaments=[{"tournament_id": 30}],
        registrations=make_rows("tournament_id player_id", (30, 1), (30, 2)),
        games=[game | {"game_id": 8}, game | {"game_id": 9, "result": "*"}],
    )

    def archive_and_count(month):
        as_of = MIDNIGHT.replace(2026, month, 1)
        return stream_archive_on_game(spark, db_dir, db_dir, as_of).count()

    assert archive_and_count(1) == 2
    enforce_constraints(spark, db_dir, db_dir)
    assert (
        cluster_games(spark, db_dir, db_dir).count() == 1 and archive_and_count(2) == 0
    )
    db = Database(spark, db_dir)
    db.append("games", create_dataframe(spark, "games", [game | {"game_id": 1}]))
    db.merge_small_files()
    db.commit()
    assert archive_and_count(3) == 2
    assert not any(
        name.startswith("seen_by") for name in Database(spark, db_dir).names()
    )


def test_rejected_games_are_quarantined(spark, messy_dir, tmp_path):
    stream_game_validation(spark, messy_dir, str(tmp_path))
    accepted, rejected = (
        {row.verdict for row in read_table(spark, str(tmp_path), table).collect()}
        for table in ("accepted_submissions", "quarantined_submissions")
    )
    assert accepted == {"accepted"}
    assert rejected == {"white_unregistered", "black_unregistered", "both_unregistered"}


def test_small_files_are_compacted_across_batches(spark, messy_dir, monkeypatch):
    monkeypatch.setattr(runner, "BATCHES_PER_MERGE", 3)
    result = stream_game_validation(spark, messy_dir, files_per_batch=1)
    assert len(result.inputFiles()) == 2
    assert_matches_sql(result, load_sql("stream_game_validation"), messy_dir)


def test_streamed_ratings_update_players_table(spark, messy_dir, tmp_path):
    stream_current_rating(spark, messy_dir, str(tmp_path), files_per_batch=1)
    expected_sql = f"""
        SELECT players.* REPLACE (synced.rating AS rating)
        FROM players JOIN ({load_sql("sync_current_rating")}) synced USING (player_id)
    """
    assert_matches_sql(
        read_table(spark, str(tmp_path), "players"), expected_sql, messy_dir
    )


def test_live_standings_reflect_table_updates_without_double_counting(spark, tmp_path):
    columns = (
        "submission_id batch_id submitted_at tournament_id white_id black_id result"
    )
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    write_tables(
        data_dir,
        players=make_rows("player_id name", (1, "Ada"), (2, "Bo"), (3, "Cy")),
        registrations=make_rows("tournament_id player_id", (30, 1), (30, 2)),
        game_submissions=make_rows(columns, (1, 1, MIDNIGHT, 30, 1, 2, "1-0")),
        change_requests=make_rows(
            "request_id kind tournament_id", (1, "enter_top_players", 30)
        ),
    )
    stream_standings(spark, data_dir, output_dir)
    record_games(spark, data_dir, data_dir)
    seed_top_players(spark, data_dir, data_dir)
    append_parquet_file(
        data_dir,
        "game_submissions",
        make_rows(columns, (2, 2, MIDNIGHT, 30, 3, 1, "1-0")),
    )
    standings = stream_standings(spark, data_dir, output_dir)
    assert collect_sorted_rows(standings, "classement", "player_id", "pts") == [
        (1, 3, 1),
        (2, 1, 1),
        (3, 2, 0),
    ]


def test_missing_feed_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="game_submissions"):
        stream_daily_results(spark, str(tmp_path))


def test_archive_is_empty_without_games(spark, tmp_path):
    data_dir = write_tables(tmp_path, players=make_rows("player_id name", (1, "Ada")))
    assert stream_archive_on_game(spark, data_dir).collect() == []


def test_daily_results_use_utc_regardless_of_session_timezone(spark, messy_dir):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        result = stream_daily_results(spark, messy_dir)
    assert_matches_sql(result, load_sql("stream_daily_results"), messy_dir)


def test_stream_preserves_session_config(spark, messy_dir):
    original_conf = spark.conf.getAll
    stream_daily_results(spark, messy_dir)
    assert spark.conf.getAll == original_conf


def test_earlier_game_file_takes_precedence_despite_late_arrival(spark, tmp_path):
    games_dir = tmp_path / "delivery" / "games"
    output_dir = str(tmp_path / "output")
    games_dir.mkdir(parents=True)
    write_tables(output_dir, games=make_rows("game_id result", (9, "stored")))

    def write_and_ingest(name, *games):
        lines = [
            "header",
            *[
                f"{game_id},1,2025-01-01,1,2,{result},Blitz"
                for game_id, result in games
            ],
        ]
        (games_dir / name).write_bytes("\r\n".join(lines).encode())
        return collect_sorted_rows(
            stream_load_games(spark, str(games_dir.parent), output_dir),
            "game_id",
            "result",
        )

    april_games = [(1, "0.5-0.5"), (2, "0-1"), (1, "*"), (9, "*")]
    assert write_and_ingest("2025-04.csv", *april_games) == [
        (1, "1/2-1/2"),
        (2, "0-1"),
        (9, "stored"),
    ]
    expected_with_march = [(1, "1/2-1/2"), (2, "1-0"), (3, "1-0"), (9, "stored")]
    assert (
        write_and_ingest("2025-03.csv", (2, "1-0"), (3, "1-0")) == expected_with_march
    )
    assert write_and_ingest("2025-05.csv", *april_games) == expected_with_march


def test_batch_and_stream_loads_use_same_file_name_order(spark, tmp_path):
    names = ["2.csv", "10.csv", "Games.csv", "a1.csv", "b1.csv"]
    games_dir = tmp_path / "in" / "games"
    games_dir.mkdir(parents=True)
    for index in (3, 1, 4, 0, 2):
        lines = [
            f"{game_id},1,2025-01-01,1,2,{names[index]},Blitz"
            for game_id in range(index + 1)
        ]
        (games_dir / names[index]).write_text("\n".join(["header", *lines]))
    streamed = stream_load_games(spark, str(games_dir.parent), files_per_batch=2)
    for games in (streamed, load_games(spark, str(games_dir.parent))):
        assert collect_sorted_rows(games, "game_id", "result") == list(enumerate(names))


def test_streams_pick_up_database_commits(spark, tmp_path):
    lines_by_layout = {
        "players": ["0,1,Ada", "0,2,Bo", "0,3,Cy"],
        "tournaments": ["30", "31"],
        "registrations": ["30,1", "30,2"],
        "games": ["1,30,,1,2,1-0", "2,31,,3,1,1-0"],
    }
    numbered_lines = [
        (file_no, line_no, layout, line)
        for file_no, layout in enumerate(lines_by_layout)
        for line_no, line in enumerate(lines_by_layout[layout], 2)
    ]
    submission = {"submission_id": 1, "batch_id": 1, "tournament_id": 30}
    db_dir = write_tables(
        tmp_path,
        csv_lines=make_rows("file_no line_no layout line", *numbered_lines),
        game_submissions=[submission | {"white_id": 2, "black_id": 1}],
        change_requests=make_rows(
            "request_id kind tournament_id", (1, "delete_tournament", 31)
        ),
    )

    def run_form_and_archive_streams(month):
        form = stream_recent_form(spark, db_dir, db_dir)
        assert collect_sorted_rows(
            form, "player_id", "last5_results"
        ) == collect_sorted_rows(recent_form(spark, db_dir))
        archive = stream_archive_on_game(
            spark, db_dir, db_dir, MIDNIGHT.replace(2026, month, 1)
        )
        return (
            collect_sorted_rows(form, "player_id", "nb"),
            archive.filter("is_new").count(),
        )

    rebuild_tables(spark, db_dir, db_dir)
    assert run_form_and_archive_streams(1) == ([(1, 2), (2, 1), (3, 1)], 3)
    record_games(spark, db_dir, db_dir)
    assert run_form_and_archive_streams(2) == ([(1, 3), (2, 2), (3, 1)], 3)
    cascade_delete(spark, db_dir, db_dir)
    assert run_form_and_archive_streams(3) == ([(1, 2), (2, 2)], 0)
    assert read_table(spark, db_dir, "rankings").filter("year = 2026").count() == 6


def test_stream_reads_games_across_two_paths_with_special_characters(spark, tmp_path):
    base_dir = write_tables(tmp_path / "a, b[1]{x}", **generate_messy_tables(seed=1))
    record_games(spark, base_dir, db_dir := str(tmp_path / "c*"))
    expected = collect_sorted_rows(
        recent_form(spark, db_dir).filter("player_id IS NOT NULL")
    )
    assert (
        collect_sorted_rows(
            stream_recent_form(spark, db_dir), "player_id", "last5_results"
        )
        == expected
    )


def test_later_batch_does_not_rescan_stored_tournament_games(spark, tmp_path):
    columns = "submission_id submitted_at tournament_id white_id black_id result"
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    write_tables(
        data_dir,
        players=make_rows("player_id name", (1, "Ada"), (2, "Bo")),
        registrations=make_rows("tournament_id player_id", (1, 1), (1, 2)),
        games=make_rows(
            "game_id tournament_id white_id black_id result", (1, 1, 1, 2, "1-0")
        ),
        game_submissions=make_rows(columns, (1, MIDNIGHT, 1, 1, 2, "0-1")),
    )
    stream_standings(spark, str(data_dir), output_dir)
    # Deliberately corrupt the files so that any read of the games table fails.
    for file in (data_dir / "games.parquet").iterdir():
        file.write_bytes(b"unreadable")
    append_parquet_file(
        data_dir, "game_submissions", make_rows(columns, (2, MIDNIGHT, 1, 2, 1, "1-0"))
    )
    standings = stream_standings(spark, str(data_dir), output_dir)
    assert collect_sorted_rows(
        standings, "classement", "player_id", "pts", "sb_score"
    ) == [
        (1, 2, 2, 2),
        (2, 1, 1, 2),
    ]


def test_compaction_clusters_submission_ids_by_day(spark, tmp_path):
    db = Database(spark, str(tmp_path))
    seen_table = "seen_by_game_validation"
    for batch in range(3):
        ids = spark.range(batch, 9_000, 3)
        db.append(
            seen_table,
            ids.selectExpr("pmod(hash(id), 100) AS day_no", "id AS submission_id"),
        )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        db.merge_small_files()
    day_ranges = (
        db.table(seen_table)
        .groupBy("_metadata.file_path")
        .agg(F.min("day_no"), F.max("day_no"))
    )
    covers_day_50 = [
        min_day <= 50 <= max_day for _, min_day, max_day in day_ranges.collect()
    ]
    assert len(covers_day_50) == 8 and sum(covers_day_50) <= 2


def test_stream_fails_when_checkpoint_is_missing(spark, messy_dir, tmp_path):
    db = Database(spark, str(tmp_path))
    db.stream_batches["daily_results"] = 4
    db.commit()
    with pytest.raises(FileNotFoundError, match="progress"):
        stream_daily_results(spark, messy_dir, str(tmp_path))
    assert not Path(tmp_path, "streams").exists()
