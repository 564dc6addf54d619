"""Tests for CSV ingestion, table commits and scratch storage."""

import gzip
import shutil
from collections import defaultdict
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from rookledger import cli
from rookledger.definitions import load_sql
from rookledger.operators.loading import find_malformed_lines, explode_problems, records
from rookledger.plans import loading
from rookledger.schemas import CSV_LAYOUTS
from rookledger.sources import scratch
from rookledger.sources.database import Database, read_table
from rookledger.sources.deliveries import read_csv_files, read_delivery
from rookledger.sources.filesystem import path_of
from tests.support import (
    assert_matches_sql,
    create_dataframe,
    read_rows,
    make_rows,
    settings,
    collect_sorted_rows,
    write_tables,
)

SPECIAL_CHARS_NAME = "a b+[1]%é{x}"


def create_csv_lines_df(spark, layout, *lines):
    rows = [
        (1, line_no, layout, line) for line_no, line in enumerate(["header", *lines], 1)
    ]
    return create_dataframe(
        spark, "csv_lines", make_rows("file_no line_no layout line", *rows)
    )


def get_input_paths(df):
    return {Path(path_of(uri).removeprefix("file:")) for uri in df.inputFiles()}


def test_fields_are_parsed_by_position_and_format(spark):
    # The malformed lines are synthetic test data.
    lines = create_csv_lines_df(
        spark,
        "rankings",
        '+7, 2024-02-29 ,2310.9,"",-0.5,extra\r',
        "7.0,2025-02-29,2147483648",
        '8,"2025-01-01,1,1,1',
        "\r",
    )
    assert collect_sorted_rows(records(lines, "rankings").drop("file_no")) == [
        (2, 7, date(2024, 2, 29), 2310, None, 0),
        (3, None, None, None, None, None),
    ]
    assert collect_sorted_rows(
        explode_problems(find_malformed_lines(lines)).drop("file_no", "layout")
    ) == [
        (2, 0, "too_many_fields", None),
        (3, 0, "too_few_fields", None),
        (3, 1, "unreadable_value", "7.0"),
        (3, 2, "unreadable_value", "2025-02-29"),
        (3, 3, "unreadable_value", "2147483648"),
        (4, 0, "broken_quoting", None),
    ]


def test_long_lines_are_not_truncated(spark):
    name = 'a,"' * 100_000
    line = '1,"' + name.replace('"', '""') + '"' + "," * 50_000
    assert (
        records(create_csv_lines_df(spark, "tournaments", line), "tournaments")
        .head()
        .name
        == name
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    csv_path = tmp_path / f"{SPECIAL_CHARS_NAME}.csv"
    gzip_path = tmp_path / "z.csv.gz"
    raw_lines = [f"line {n}\r" if n % 7 else "" for n in range(1, 3001)]
    csv_path.write_bytes("\n".join(raw_lines).encode())
    gzip_path.write_bytes(gzip.compress(b"one\ntwo\n"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        lines = read_csv_files(
            spark, [(str(gzip_path), "players"), (str(csv_path), "games")]
        )
    assert collect_sorted_rows(lines) == [
        (1, 1, "players", "one"),
        (1, 2, "players", "two"),
        *[(2, line_no, "games", text) for line_no, text in enumerate(raw_lines, 1)],
    ]


def test_loading_csv_folder_matches_loading_csv_lines_table(spark, messy_dir, tmp_path):
    lines_by_file = defaultdict(dict)
    for row in read_rows(messy_dir, "csv_lines"):
        lines_by_file[row["layout"], f"{row['file_no']:04d}.csv"][row["line_no"]] = row[
            "line"
        ]
    for path_parts, lines in lines_by_file.items():
        path = tmp_path.joinpath("delivery", *path_parts)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            "".join(f"{lines[line_no]}\n" for line_no in sorted(lines)).encode()
        )

    report = loading.rebuild_tables(
        spark, str(tmp_path / "delivery"), str(tmp_path / "db")
    )
    assert_matches_sql(report, load_sql("rebuild_tables"), messy_dir)
    for table in CSV_LAYOUTS:
        stored = read_table(spark, str(tmp_path / "db"), table)
        assert_matches_sql(stored, load_sql(f"load_{table}"), messy_dir)


def test_files_load_in_user_specified_order(spark, tmp_path):
    delivery_dir = tmp_path / "delivery"
    output_dir = str(tmp_path / "saved")
    (delivery_dir / "players").mkdir(parents=True)
    for month in ("Mars", "Avril"):
        (delivery_dir / "players" / f"{month}.csv").write_text(f"header\n0,1,{month}")
    assert collect_sorted_rows(
        loading.load_players(spark, str(delivery_dir)), "name"
    ) == [("Avril",)]
    file_args = ["--files", "players/Mars.csv", "players/Avril.csv"]
    cli.main(["load_players", str(delivery_dir), *file_args, "--save", output_dir])
    assert collect_sorted_rows(spark.read.parquet(output_dir), "name") == [("Mars",)]
    with pytest.raises(FileNotFoundError, match="Mai"):
        loading.load_players(spark, str(delivery_dir), files=["players/Mai.csv"])


def test_read_delivery_raises_when_no_files_exist(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_delivery(spark, str(tmp_path))


def test_malformed_lines_are_quarantined_unchanged(spark, messy_dir, tmp_path):
    loading.import_problems(spark, messy_dir, str(tmp_path))
    expected_sql = f"FROM csv_lines SEMI JOIN ({load_sql('import_problems')}) USING (file_no, line_no)"
    quarantined = read_table(spark, str(tmp_path), "quarantined_lines")
    assert_matches_sql(quarantined.drop("problems"), expected_sql, messy_dir)


@pytest.fixture
def folder(tmp_path):
    players = [{"player_id": n, "name": "Ada"} for n in range(9)]
    return write_tables(tmp_path / SPECIAL_CHARS_NAME, files=3, players=players)


def test_changes_are_visible_to_other_readers_only_after_commit(spark, folder):
    db = Database(spark, folder)
    db.append("players", spark.sql("SELECT 9 AS player_id"))
    assert (
        db.table("players").count(),
        read_table(spark, folder, "players").count(),
    ) == (10, 9)
    db.commit()
    assert read_table(spark, folder, "players").count() == 10


def test_delete_rewrites_only_affected_files_and_retains_originals(spark, folder):
    db = Database(spark, folder)
    original_paths = get_input_paths(db.table("players"))
    db.delete("players", spark.sql("SELECT 4 AS player_id"))
    db.commit()
    remaining = read_table(spark, folder, "players")
    assert [
        player_id for (player_id,) in collect_sorted_rows(remaining, "player_id")
    ] == [0, 1, 2, 3, 5, 6, 7, 8]
    assert len(original_paths & get_input_paths(remaining)) == 2
    assert all(path.exists() for path in original_paths)


def test_second_concurrent_commit_fails(spark, folder):
    first_db = Database(spark, folder)
    second_db = Database(spark, folder)
    first_db.commit()
    second_db.clear("players")
    with pytest.raises(FileExistsError):
        second_db.commit()
    assert read_table(spark, folder, "players").count() == 9


def test_copied_database_reads_its_own_files(spark, folder, tmp_path):
    db = Database(spark, folder)
    db.append("players", spark.sql("SELECT 9 AS player_id"))
    db.commit()
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    files = get_input_paths(read_table(spark, str(copy_dir), "players"))
    assert len(files) == 4 and all(path.is_relative_to(copy_dir) for path in files)


def test_missing_table_raises_but_missing_log_is_empty(spark, tmp_path):
    db = Database(spark, str(tmp_path))
    assert db.table("deletions_log").collect() == []
    with pytest.raises(FileNotFoundError, match="players"):
        db.table("players")


def test_cleanup_removes_only_scratch_tables_created_in_its_scope(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.cleaning_up():
        files = get_input_paths(scratch.materialize(spark.range(3)))
    assert files and not any(path.exists() for path in files)
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_shared_storage_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
