"""Find rating pools: the connected components of the graph of players linked by games."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rookledger.operators.components import BATCHES_PER_CHUNK, connected_components
from rookledger.operators.keyed import skew_join


def rating_pools(
    games: DataFrame, batches_per_chunk: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Return the pool ID (its lowest player ID) and pool size for every player in ``games``."""
    edges = games.selectExpr(
        "bigint(coalesce(white_id, black_id)) AS a",
        "bigint(coalesce(black_id, white_id)) AS b",
    ).filter("a IS NOT NULL")
    components = connected_components(edges, batches_per_chunk)
    pools = components.groupBy("root").agg(
        F.min("node").alias("pool_id"), count("*").alias("pool_size")
    )
    return skew_join(components, pools, ["root"]).selectExpr(
        "node AS player_id", "pool_id", "pool_size"
    )
