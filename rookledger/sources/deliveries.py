"""Read CSV deliveries as numbered lines: ``file_no``, ``line_no``, ``layout`` and ``line``.

Loads deduplicate by keeping the first row per key, and validation reports refer to line numbers, so
a parallel read must preserve file and line order. A delivery folder contains either

* one subfolder of files per layout, such as ``players/2025-03.csv``, or
* pre-numbered lines in ``csv_lines.parquet``.
"""

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode

from rookledger.operators.ranking import number_sorted_runs
from rookledger.schemas import CSV_LAYOUTS
from rookledger.sources.database import Database
from rookledger.sources.filesystem import Folder, without_globbing


def read_delivery(
    spark: SparkSession,
    delivery_dir: str,
    layouts: Iterable[str] = tuple(CSV_LAYOUTS),
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Read the lines for the given layouts from a delivery folder.

    Files are ordered by ``file_key``. If ``files`` lists any files for a layout, such as
    ``players/Mars.csv``, only those are read for it. They are numbered first, in the order given.
    """
    delivery, layouts, files = Database(spark, delivery_dir), list(layouts), files or []
    for file in files:
        if file.partition("/")[0] not in CSV_LAYOUTS or not delivery.folder.has(file):
            raise FileNotFoundError(
                f"{file} is no <layout>/<file> of {delivery.folder.path}"
            )
    if not files and delivery.has("csv_lines"):
        return delivery.table("csv_lines").filter(col("layout").isin(layouts))

    inputs = [(file, file.partition("/")[0]) for file in files]
    explicit_layouts = {layout for _, layout in inputs}
    for layout in [layout for layout in layouts if layout not in explicit_layouts]:
        filenames = sorted(delivery.folder.names(layout), key=file_key)
        inputs += [(f"{layout}/{name}", layout) for name in filenames]
    paths = [
        (delivery.folder.child(file), layout)
        for file, layout in inputs
        if layout in layouts
    ]
    if not paths:
        raise FileNotFoundError(
            f"no files for {', '.join(layouts)} in {delivery.folder.path}"
        )
    return read_csv_files(spark, paths)


def file_key(name: str) -> str:
    """Return a unique natural sort key for a filename, so ``2.csv`` sorts before ``10.csv``."""

    def prefix_with_length(match: re.Match) -> str:
        number = str(int(match[0]))
        return f"{len(number):03}{number}"

    return f"{re.sub('[0-9]+', prefix_with_length, name)}\0{name}"


def read_csv_files(spark: SparkSession, files: Sequence[tuple[str, str]]) -> DataFrame:
    """Read lines from ``(path, layout)`` pairs, numbering the files in the order given."""
    paths = [Folder(spark, path).path for path, _ in files]
    layouts = [kind for _, kind in files]
    patterns = sorted({*map(without_globbing, paths)})
    lines = number_lines(with_file_metadata(spark.read.text(patterns, lineSep="\n")))
    # Spark knows an Arrow table's size. With a Python list it would shuffle all lines by path.
    file_index = pa.table(
        {"path": paths, "layout": layouts, "file_no": range(1, len(files) + 1)}
    )
    file_index_df = spark.createDataFrame(file_index)
    return lines.join(file_index_df, "path").select(
        "file_no", "line_no", "layout", "line"
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select each ``line`` of a text scan with its file ``path`` and input ``split`` offset."""
    return text_df.select(
        _decode_uri(col("_metadata.file_path")).alias("path"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to unshuffled ``with_file_metadata`` output. Large files stay split."""
    return number_sorted_runs(lines, col("split"), "line_no", within=["path"])


def _decode_uri(uri: Column) -> Column:
    return url_decode(replace(uri, lit("+"), lit("%2B")))
