"""Parquet table layout, optimized for data skipping on lookups.

Games are sorted by tournament across all files of a write, so min/max statistics prune most row
groups in a tournament lookup. Game id is the secondary sort key, which spreads a very large league
across tasks. A player's games fall in a few tournaments, and Bloom filters on the id columns prune
the remaining row groups. For row groups with few distinct ids, Parquet uses dictionary filtering
instead.
"""

from pyspark.sql import DataFrame

from rookledger import schemas

# Small enough for a 256 KB Bloom filter to hold every id at a 1% false positive rate.
ROWS_PER_ROW_GROUP = 2**17

# Parquet builds this many Bloom filters of different sizes and keeps the smallest that fits.
_BLOOM_FILTER_CANDIDATES = 8


def write_table(df: DataFrame, table_name: str, path: str) -> None:
    """Write ``df`` to a new folder using the table's schema, clustering and partitioning."""
    if table_name in schemas.TABLE_SCHEMAS:
        df = schemas.conform_to_schema(df, table_name)
    if sort_keys := schemas.CLUSTER_COLUMNS.get(table_name):
        df = df.orderBy(*sort_keys)
    df.write.options(**_get_lookup_write_options(table_name)).parquet(
        path, partitionBy=schemas.PARTITION_COLUMNS.get(table_name)
    )


def _get_lookup_write_options(table_name: str) -> dict[str, int | bool]:
    if table_name not in schemas.LOOKUP_ID_COLUMNS:
        return {}
    options = {
        "parquet.block.row.count.limit": ROWS_PER_ROW_GROUP,
        "parquet.bloom.filter.max.bytes": 2 * ROWS_PER_ROW_GROUP,
        "parquet.bloom.filter.adaptive.enabled": True,
    }
    for column in schemas.LOOKUP_ID_COLUMNS[table_name]:
        options[f"parquet.bloom.filter.enabled#{column}"] = True
        options[f"parquet.bloom.filter.candidates.number#{column}"] = (
            _BLOOM_FILTER_CANDIDATES
        )
    return options
