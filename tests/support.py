"""Helpers for building small test tables and comparing results with their SQL definitions."""

import math
import time
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql.pandas.types import to_arrow_schema

from rookledger.schemas import FEED_SCHEMAS, RECORD_SCHEMAS, TABLE_SCHEMAS

INPUT_TABLES = [*RECORD_SCHEMAS, "deletions_log", *FEED_SCHEMAS]


def make_rows(columns, *rows):
    """Build row dicts from space-separated column names and value tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def append_parquet_file(data_dir, table, rows):
    """Append ``rows`` to a table as a new Parquet file. Omitted columns are null."""
    schema = pa.schema(
        f for f in to_arrow_schema(TABLE_SCHEMAS[table]) if f.name != "rank"
    )
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path / f"{uuid4().hex}.parquet")


def write_tables(data_dir, files=1, **tables):
    """Write each input table round-robin across ``files`` files. Omitted tables are empty."""
    for table in INPUT_TABLES:
        for part in range(files):
            append_parquet_file(data_dir, table, tables.get(table, [])[part::files])
    return str(data_dir)


def run_duckdb_sql(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).to_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return in_order(map(tuple, selected_df.collect()))


def in_order(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists of tuples are equal, comparing floats within ``tolerance``."""
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            a == b
            or isinstance(a, float)
            and b is not None
            and math.isclose(a, b, abs_tol=tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql, data_dir, ordered=False):
    """Assert that a DataFrame has the same column names, types and rows as the SQL result."""
    tables = df.toArrow(), run_duckdb_sql(sql, data_dir)
    actual, expected = (
        [(field.name, field.type.id) for field in t.schema] for t in tables
    )
    assert actual == expected
    rows = (
        list(zip(*(column.to_pylist() for column in table.columns))) for table in tables
    )
    assert_same_rows(*(rows if ordered else map(in_order, rows)))


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def create_dataframe(spark, table, rows):
    """Create a DataFrame with the given table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table]))
    )


def read_rows(data_dir, table):
    """Read all rows of an input table as dicts."""
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def get_physical_plan(df):
    """Return the physical plan as text. It is the final plan if ``df`` has been collected."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def measure_io_bytes(spark, action):
    """Run ``action`` and return its result and total shuffle write, disk spill and output bytes.

    Spark retains only the most recent stages, so metrics are polled while the action runs.
    """
    sc = spark.sparkContext
    tag = uuid4().hex
    bytes_by_stage = {}
    succeeded_jobs = set()
    scala_sc = sc._jsc.sc()

    def run_with_job_tag():
        sc.addJobTag(tag)
        try:
            return action()
        finally:
            sc.removeJobTag(tag)

    def poll_stage_metrics():
        for job_id in scala_sc.statusTracker().getJobIdsForTag(tag):
            if job_id not in succeeded_jobs and (
                job_info := sc.statusTracker().getJobInfo(job_id)
            ):
                for stage_id in job_info.stageIds:
                    with suppress(Py4JJavaError):
                        stage = scala_sc.statusStore().lastStageAttempt(stage_id)
                        sizes = stage.shuffleWriteBytes(), stage.diskBytesSpilled()
                        bytes_by_stage[stage_id] = max(
                            bytes_by_stage.get(stage_id, 0),
                            sum(sizes) + stage.outputBytes(),
                        )
                if job_info.status == "SUCCEEDED":
                    succeeded_jobs.add(job_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_with_job_tag)
        while wait([future], timeout=2).not_done:
            poll_stage_metrics()
    time.sleep(1)
    poll_stage_metrics()
    return future.result(), sum(bytes_by_stage.values())
