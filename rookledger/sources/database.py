"""A folder of Parquet tables with atomic multi-table commits.

A folder starts out unversioned, with each table in a file or flat folder ``<name>.parquet``. Jobs
never overwrite data: they write new Parquet folders under ``tables/`` and then commit a manifest
under ``versions/`` that lists each table's paths. Readers use the latest manifest, so a job that
stops before committing has no visible effect.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rookledger import schemas
from rookledger.operators.keyed import Transform, skew_join
from rookledger.sources import scratch
from rookledger.sources.filesystem import Folder, path_of, without_globbing
from rookledger.sources.layout import write_table

_log = logging.getLogger(__name__)

_SMALL_FILE_BYTES = 8 * 2**20

# Callbacks invoked with the database after each successful commit.
post_commit_hooks: list[Callable[[Database], None]] = []


class Database:
    """The tables in a folder, including this instance's uncommitted changes.

    Tables missing from the folder fall back to ``base``. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, base: Database | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._base = base
        self.version = 0
        self._paths: dict[str, list[str]] = {}
        self._game_arrivals: list[str] | None = None
        self.stream_batches: dict[str, int] = {}
        if versions := self.folder.names("versions"):
            self._load(versions[-1])

    @classmethod
    def for_output(
        cls, spark: SparkSession, output_dir: str | None, data_dir: str | None = None
    ) -> Database:
        """Open a job's output database, using the tables in ``data_dir`` as its base."""
        base = cls(spark, data_dir) if data_dir else None
        return cls(spark, output_dir or scratch.create_scratch_folder(spark).path, base)

    def catch_up(self) -> None:
        """If another job has committed, load the latest version and discard uncommitted changes."""
        if self.folder.has(f"versions/{_version_filename(self.version + 1)}"):
            self._load(self.folder.names("versions")[-1])

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return self._find(name) is not None

    def table(self, name: str) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later changes."""
        return self._read(name, self.paths_of(name))

    def tables(self, *names: str) -> list[DataFrame]:
        """Return the named tables in the order given."""
        return [self.table(name) for name in names]

    def names(self) -> list[str]:
        """Return the sorted names of all existing tables."""
        return sorted(
            name for name in {*schemas.TABLE_SCHEMAS, *self._paths} if self.has(name)
        )

    def paths_of(self, name: str) -> list[str]:
        """Return the table's file and folder paths. Only appends leave the first path unchanged."""
        paths = self._find(name)
        if paths is None and name not in schemas.ON_DEMAND_SCHEMAS:
            raise FileNotFoundError(
                f"no table {name} in {(self._base or self).folder.path}"
            )
        return paths or []

    def game_arrivals(self) -> list[str]:
        """Return the paths where games were originally ingested, even if since rewritten."""
        if self._game_arrivals is not None:
            return self._game_arrivals
        owns_games = (
            not self._base or "games" in self._paths or self.folder.has("games.parquet")
        )
        return self.paths_of("games") if owns_games else self._base.game_arrivals()

    def replace(self, name: str, df: DataFrame, are_new: bool = True) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows.

        Pass ``are_new=False`` for rows derived from existing data, so they do not count as newly
        ingested.
        """
        new_paths = [self._write(name, df)]
        if name == "games":
            self._game_arrivals = new_paths if are_new else self.game_arrivals()
        self._paths[name] = new_paths
        return self.table(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` without rewriting existing files and return the written rows."""
        new_path = self._write(name, df)
        self._move(name, [*self.paths_of(name), new_path], added=[new_path])
        return self._read(name, [new_path])

    def clear(self, name: str) -> None:
        """Truncate the table."""
        self._paths[name] = []

    def rewrite(self, name: str, row_filter: Transform, transform: Transform) -> None:
        """Apply ``transform`` copy-on-write to the files with rows matching ``row_filter``.

        Other files are kept as they are. ``transform`` must leave non-matching rows unchanged.
        """
        affected, unaffected = self.paths_of(name), set()
        existing_df = self.table(name)
        if len(files := existing_df.inputFiles()) > 1:
            with_path_df = existing_df.select("*", "_metadata.file_path")
            uris_df = row_filter(with_path_df).select("file_path").distinct()
            affected = [path_of(uri) for (uri,) in uris_df.collect()]
            unaffected = {*map(path_of, files)}
            for path in affected:
                unaffected.remove(path)
        new_path = self._write(name, transform(self._read(name, affected)))
        appended_paths = [*self.paths_of(name), new_path]
        self._move(
            name, [new_path, *sorted(unaffected)] if affected else appended_paths
        )

    def update(self, name: str, keys_df: DataFrame, transform: Transform) -> None:
        """Apply ``transform``, which must only affect rows matching ``keys_df``."""
        self.rewrite(name, _build_key_filter(keys_df, "left_semi"), transform)

    def delete(self, name: str, keys_df: DataFrame) -> None:
        """Delete rows matching ``keys_df``, using all of its columns as the join key."""
        self.update(name, keys_df, _build_key_filter(keys_df, "left_anti"))

    def upsert(self, name: str, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert ``df``, replacing all existing rows that match on ``key_columns``."""
        keys_df, df = df.select(*key_columns), schemas.conform_to_schema(df, name)
        drop_matches = _build_key_filter(keys_df, "left_anti")
        self.update(
            name, keys_df, lambda existing_df: drop_matches(existing_df).unionByName(df)
        )

    def merge_small_files(self) -> None:
        """Compact the small files left by repeated appends."""
        for name in [name for name, paths in self._paths.items() if len(paths) > 1]:
            paths = [*map(without_globbing, self._paths[name])]
            files = (
                self.spark.read.load(paths, "binaryFile")
                .select("path", "length")
                .collect()
            )
            small_files = [path for path, size in files if size < _SMALL_FILE_BYTES]
            large_files = [path for path, size in files if size >= _SMALL_FILE_BYTES]
            if len(small_files) > 1:
                df = self._read(name, small_files)
                sort_keys = schemas.LOOKUP_SORT_COLUMNS.get(name)
                compacted_df = (
                    df.orderBy(*sort_keys) if sort_keys else df.hint("rebalance")
                )
                self._move(name, [self._write(name, compacted_df), *large_files])

    def commit(self) -> None:
        """Commit all changes atomically. Fails if another job has committed in the meantime."""
        for name in [
            *schemas.RECORD_SCHEMAS,
            "deletions_log",
            *schemas.FEED_LOG_SCHEMAS,
        ]:
            if (paths := self._find(name)) is not None:
                self._move(name, paths)

        def to_relative(paths: list[str]) -> list[str]:
            return [path.removeprefix(self.folder.child("")) for path in paths]

        manifest = {
            "tables": {name: to_relative(paths) for name, paths in self._paths.items()},
            "game_arrivals": self._game_arrivals and to_relative(self._game_arrivals),
            "stream_batches": self.stream_batches,
        }
        manifest_json = json.dumps(manifest, indent=1)
        self.folder.publish_text(
            "versions", _version_filename(self.version + 1), manifest_json
        )
        self.version += 1
        _log.info("committed version %d of %s", self.version, self.folder.path)
        for hook in post_commit_hooks:
            hook(self)

    def _move(self, name: str, paths: list[str], added: Sequence[str] = ()) -> None:
        """Point the table at ``paths``. Only the paths in ``added`` count as newly ingested."""
        if name == "games":
            self._game_arrivals = [*self.game_arrivals(), *added]
        self._paths[name] = paths

    def _load(self, version_file: str) -> None:
        def to_absolute(paths: list[str]) -> list[str]:
            return [path if ":/" in path else self.folder.child(path) for path in paths]

        manifest = json.loads(self.folder.read_text(f"versions/{version_file}"))
        self.version = int(version_file.removesuffix(".json"))
        self.stream_batches = manifest["stream_batches"]
        self._paths = {
            name: to_absolute(paths) for name, paths in manifest["tables"].items()
        }
        ingested_paths = manifest.get("game_arrivals")
        self._game_arrivals = ingested_paths and to_absolute(ingested_paths)

    def _find(self, name: str) -> list[str] | None:
        if name in self._paths:
            return self._paths[name]
        if self.folder.has(f"{name}.parquet"):
            return [self.folder.child(f"{name}.parquet")]
        # A live table is tied to its stream's checkpoint, so it is not inherited from the base.
        return (
            self._base._find(name)
            if self._base and name not in schemas.LIVE_SCHEMAS
            else None
        )

    def _read(self, name: str, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return schemas.conform_to_schema(self.spark.range(0), name).limit(0)
        reader = self.spark.read
        if name in schemas.TABLE_SCHEMAS:
            reader = reader.schema(schemas.TABLE_SCHEMAS[name])
        return reader.parquet(*map(without_globbing, paths))

    def _write(self, name: str, df: DataFrame) -> str:
        path = self.folder.child(f"tables/{name}/{uuid4().hex}")
        write_table(df, name, path)
        return path


def _version_filename(version: int) -> str:
    return f"{version:012d}.json"


def _build_key_filter(keys_df: DataFrame, how: str) -> Transform:
    return lambda df: skew_join(df, keys_df.distinct(), keys_df.columns, how)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from the database in ``data_dir``."""
    return Database(spark, data_dir).table(name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same version of the database in ``data_dir``."""
    return Database(spark, data_dir).tables(*names)


def publish_table(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Create or replace a table from ``df``, commit it and return the written rows."""
    database = Database.for_output(df.sparkSession, output_dir)
    written_df = database.replace(name, df)
    database.commit()
    return written_df
