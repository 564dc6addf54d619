"""Points, tie-breaks and ranks within each tournament.

The data can be heavily skewed: one online league may hold a third of all games, and one account may
play most of those. Such a tournament is never partitioned by tournament id alone until it has been
aggregated to counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, expr, lit, zeroifnull

from rookledger.functions.results import white_score
from rookledger.operators.crowds import find_hot_keys, split_by_hot_keys
from rookledger.operators.games import unpivot_sides, by_colour, score_sides
from rookledger.operators.keyed import (
    join_known_players,
    build_id_filter,
    salt,
    skew_join,
)
from rookledger.operators.ranking import (
    leaderboard_order,
    count_preceding,
    top_per_group,
)
from rookledger.sources.scratch import materialize

ENTRY_KEY = ["tournament_id", "player_id"]
PAIRING_KEY = ["tournament_id", "white_id", "black_id"]

# Tournaments with up to this many games, which covers even large opens, are scored in one task.
TOURNAMENT_SKEW_THRESHOLD = 10_000

# Number of consecutive tie-break values per band. Tie-breaks are multiples of a quarter point.
_BAND_WIDTH = 4_096


def filter_to_tournament(
    games: DataFrame, players: DataFrame, tournament_id: int | None
) -> tuple[DataFrame, DataFrame]:
    """Filter games and players to one tournament, with predicates pushed down to both scans.

    Tournaments are scored independently, so its results are the same as with the full tables.
    If ``tournament_id`` is None, the tables are returned unchanged.
    """
    if tournament_id is None:
        return games, players
    filtered_games = games.filter(col("tournament_id") == tournament_id)
    return filtered_games, players.transform(
        build_id_filter(unpivot_sides(filtered_games).select("player_id"))
    )


def tournament_points(games: DataFrame, players: DataFrame) -> DataFrame:
    """Sum each known player's points per tournament. Games without a valid result score zero."""
    points = (
        score_sides(games)
        .groupBy(*ENTRY_KEY)
        .agg(F.sum(zeroifnull("score")).alias("pts"))
    )
    return join_known_players(points, players, "name").select(*ENTRY_KEY, "name", "pts")


def tournament_performance(games: DataFrame, players: DataFrame) -> DataFrame:
    """Return each known player's points per game. Any non-decisive result scores half a point."""
    avg_score = avg(coalesce("score", lit(0.5))).alias("points_par_partie")
    averages = score_sides(games).groupBy(*ENTRY_KEY).agg(avg_score)
    return join_known_players(averages, players, "name").select(
        *ENTRY_KEY, "name", "points_par_partie"
    )


def top_tournament_performers(
    games: DataFrame, players: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the players with the most points per game in each tournament."""
    performance = tournament_performance(
        games.filter("tournament_id IS NOT NULL"), players
    )
    return top_per_group(
        performance, ["tournament_id"], leaderboard_order("points_par_partie"), limit
    )


def compute_pair_totals(games: DataFrame) -> DataFrame:
    """Sum White's and Black's points per tournament and pairing, which is enough for standings.

    Totals from separate batches of games can be combined with a plain union.
    """
    return (
        _compute_game_points(games)
        .groupBy(*PAIRING_KEY)
        .agg(
            F.sum("white_pts").alias("white_pts"), F.sum("black_pts").alias("black_pts")
        )
    )


def sonneborn_berger(games: DataFrame, players: DataFrame) -> DataFrame:
    """Compute each known player's tie-break: beaten opponents' points plus half of drawn opponents'.

    Only opponents in ``players`` count, and players with no such opponent are omitted.
    """
    return compute_tournament_scores(compute_pair_totals(games), players).drop("pts")


def compute_tournament_scores(totals: DataFrame, players: DataFrame) -> DataFrame:
    """Derive ``pts`` and ``sb_score`` for all players in the standings from ``compute_pair_totals``."""
    return _with_tie_breaks(_compute_player_points(totals, players), totals)


def update_scores(
    new_totals: DataFrame, scores: DataFrame, totals: DataFrame, players: DataFrame
) -> DataFrame:
    """Incrementally update ``scores``, computed from the pair ``totals``, with ``new_totals``.

    A tie-break increases by the new results times the opponents' updated points, plus the previous
    results times the points those opponents just gained. Only pairings of players who gained points
    are therefore read from ``totals``. ``sb_score`` is null until a player faces a known opponent.
    """
    new_results = _get_scores_by_opponent(new_totals)
    gains = join_known_players(
        new_results.groupBy(*ENTRY_KEY).agg(F.sum("score").alias("gain")), players
    )
    joined = gains.join(scores, ENTRY_KEY, "left")
    updated_points = materialize(
        joined.selectExpr(*ENTRY_KEY, "gain", "zeroifnull(pts) + gain AS pts")
    )

    opponents = updated_points.withColumnRenamed("player_id", "opponent_id")
    filter_to_gainers = build_id_filter(
        opponents.filter("gain > 0").select("opponent_id")
    )
    previous_results = filter_to_gainers(
        _get_scores_by_opponent(totals, scan_per_colour=True)
    )
    results = new_results.withColumn("is_new", lit(True)).unionByName(
        previous_results, allowMissingColumns=True
    )
    sb_deltas = skew_join(
        results, opponents, ["opponent_id", "tournament_id"]
    ).selectExpr(*ENTRY_KEY, "score * if(is_new, pts, gain) AS sb_score")
    partial_scores = scores.unionByName(
        updated_points.selectExpr(*ENTRY_KEY, "gain AS pts"), True
    )
    sums = [F.sum(column).alias(column) for column in ("pts", "sb_score")]
    # Only known players have non-null points, so the filter drops unknown ids.
    return (
        partial_scores.unionByName(sb_deltas, True)
        .groupBy(*ENTRY_KEY)
        .agg(*sums)
        .filter("pts IS NOT NULL")
    )


def tournament_standings(
    games: DataFrame,
    players: DataFrame,
    tournament_id: int | None = None,
    lazy: bool = False,
) -> DataFrame:
    """Rank players by points and tie-break in one or all tournaments. Ties on both share a rank.

    Scores are materialized eagerly, so pass ``tournament_id`` instead of filtering the result.
    With ``lazy``, nothing is materialized and a later tournament filter is pushed down to the scans.
    """
    games, players = filter_to_tournament(games, players, tournament_id)
    results = _compute_game_points(games)
    points = _compute_player_points(results, players)
    hot_keys = find_hot_keys(results, ["tournament_id"], TOURNAMENT_SKEW_THRESHOLD)
    if not lazy and hot_keys.isEmpty():
        return _with_player_names(
            materialize(_rank_small_tournaments(points, results)), players
        )
    (small_results, hot_results), (small_points, hot_points) = (
        split_by_hot_keys(df, hot_keys) for df in (results, points)
    )
    # The nested join that selects hot_points would block pushdown of a later filter to the scan.
    hot_scores = _with_tie_breaks(points if lazy else hot_points, hot_results)
    ranked = _rank_small_tournaments(small_points, small_results).unionByName(
        with_standings_rank(hot_scores)
    )
    return _with_player_names(ranked if lazy else materialize(ranked), players)


def build_standings(scores: DataFrame, players: DataFrame) -> DataFrame:
    """Add player names and ranks to the output of ``compute_tournament_scores``."""
    return _with_player_names(with_standings_rank(scores), players)


def with_standings_rank(scores: DataFrame) -> DataFrame:
    """Add the rank ``classement``: 1 plus the number of rows in the tournament with a better score.

    Ranks come from counts instead of a full sort. Rows are counted in buckets of equal score, salted
    to spread large ties. Bucket counts are accumulated within a narrow score band, and each band has
    an offset row with the count of all higher bands, so the tournament-wide window processes only
    one row per band.

    Counts are attached to rows with a union instead of a join, because Spark pushes a tournament
    filter down into every branch of a union, but not through nested joins.
    """
    bucket_key = ["tournament_id", "pts", "quarters", "salt"]
    band_key = ["tournament_id", "pts", "band"]
    quarter_points = (col("sb_score") * 4).cast("long")
    salted = scores.withColumns({"quarters": quarter_points, "salt": salt("player_id")})
    bucket_counts = (
        salted.groupBy(*bucket_key)
        .count()
        .withColumn("band", expr(f"quarters div {_BAND_WIDTH}"))
    )
    band_offsets = (
        bucket_counts.groupBy(*band_key)
        .agg(F.sum("count").alias("size"))
        .select(
            *band_key,
            ((col("band") + 1) * _BAND_WIDTH).alias("quarters"),
            count_preceding(
                "size", ["tournament_id"], [desc("pts"), desc("band")]
            ).alias("count"),
        )
    )
    band_window = Window.partitionBy(*band_key).orderBy(desc("quarters"))
    preceding_count = F.sum("count").over(
        band_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = bucket_counts.unionByName(
        band_offsets, allowMissingColumns=True
    ).select(*bucket_key, preceding_count.alias("ahead"))

    rank = (F.max("ahead").over(Window.partitionBy(*bucket_key)) + 1).cast("int")
    ranked = salted.unionByName(bucket_offsets, allowMissingColumns=True).withColumn(
        "classement", rank
    )
    return ranked.filter("player_id IS NOT NULL").select(*scores.columns, "classement")


def _compute_game_points(games: DataFrame) -> DataFrame:
    """Return per-game points with the same columns as ``compute_pair_totals``."""
    score = white_score()
    return games.filter("tournament_id IS NOT NULL").select(
        *PAIRING_KEY,
        zeroifnull(score).alias("white_pts"),
        zeroifnull(1 - score).alias("black_pts"),
    )


def _compute_player_points(totals: DataFrame, players: DataFrame) -> DataFrame:
    points = (
        _get_scores_by_opponent(totals)
        .groupBy(*ENTRY_KEY)
        .agg(F.sum("score").alias("pts"))
    )
    return join_known_players(points, players)


def _with_tie_breaks(points: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``sb_score`` to ``points``, keeping only players with a known opponent in ``totals``."""
    opponents = points.withColumnRenamed("player_id", "opponent_id")
    joined = skew_join(
        _get_scores_by_opponent(totals), opponents, ["opponent_id", "tournament_id"]
    )
    return _sum_scores(
        joined.selectExpr(*ENTRY_KEY, "score * pts AS earned").unionByName(points, True)
    )


def _rank_small_tournaments(points: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute tie-breaks and ranks with a single shuffle, for tournaments that each fit in a task.

    Each player's points are encoded as a self-play game with a null score, which puts them in the
    same window partition as the rows of everyone who faced that player.
    """
    self_pairings = points.selectExpr(
        "tournament_id", "player_id AS white_id", "player_id AS black_id", "pts"
    )
    sides = unpivot_sides(
        totals.unionByName(self_pairings, True).repartition("tournament_id")
    )
    opponent_points = F.max("pts").over(
        Window.partitionBy("tournament_id", "opponent_id")
    )
    partial_scores = sides.withColumn(
        "earned", by_colour("white_pts", "black_pts") * opponent_points
    )
    rank_window = Window.partitionBy("tournament_id").orderBy(
        desc("pts"), desc("sb_score")
    )
    return _sum_scores(partial_scores).withColumn(
        "classement", F.rank().over(rank_window)
    )


def _sum_scores(partial_scores: DataFrame) -> DataFrame:
    scores = partial_scores.groupBy(*ENTRY_KEY).agg(
        F.max("pts").alias("pts"), F.sum("earned").alias("sb_score")
    )
    return scores.dropna(subset=["pts", "sb_score"])


def _with_player_names(ranked: DataFrame, players: DataFrame) -> DataFrame:
    return join_known_players(ranked, players, "name").select(
        *ENTRY_KEY, "name", "pts", "sb_score", "classement"
    )


def _get_scores_by_opponent(
    totals: DataFrame, scan_per_colour: bool = False
) -> DataFrame:
    """Unpivot the output of ``compute_pair_totals`` into each side's score against the other."""
    score = by_colour("white_pts", "black_pts").alias("score")
    return unpivot_sides(totals, scan_per_colour).select(
        *ENTRY_KEY, "opponent_id", score
    )
