"""Analyses of the monthly rating history.

The history should have one row per player and month, but uniqueness is not enforced. Windows
partitioned by player therefore run only after deduplicating to one row per month, which bounds
the partition size by the number of months.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    isnull,
    lag,
    lit,
    sequence,
    struct,
)

from rookledger.functions.periods import (
    AFTER_ALL_MONTHS,
    BEFORE_ALL_MONTHS,
    month_number,
    month_sort_key,
)
from rookledger.operators.crowds import find_hot_keys, split_by_hot_keys
from rookledger.operators.keyed import join_known_players, skew_join
from rookledger.operators.players import best
from rookledger.operators.ranking import (
    leaderboard_order,
    rank_by_counting,
    rank_by_rating,
    top_per_group,
)
from rookledger.operators.sieve import (
    build_bloom_filter,
    find_missing_keys,
    split_by_bloom_filters,
)
from rookledger.sources.scratch import materialize

MONTH_KEY = ["year", "month"]
PLAYER_MONTH_KEY = ["player_id", *MONTH_KEY]
HAS_MONTH = "year IS NOT NULL AND month IS NOT NULL"

# No career spans more months than this, so a higher row count implies duplicate or invalid rows.
PLAYER_SKEW_THRESHOLD = 1_200

_IS_LATER = "year2 > year1 OR (year2 = year1 AND month2 > month1)"


def get_monthly_ratings(rankings: DataFrame) -> DataFrame:
    """Return the highest ``rating`` per player and month, ignoring null keys and ratings."""
    valid_rows = rankings.filter(
        f"{HAS_MONTH} AND player_id IS NOT NULL AND rating IS NOT NULL"
    )
    return valid_rows.groupBy(*PLAYER_MONTH_KEY).agg(F.max("rating").alias("rating"))


def get_calendar_month_ratings(rankings: DataFrame) -> DataFrame:
    """Return the monthly ratings for months 1 to 12, with a sequential ``month_no``."""
    monthly = get_monthly_ratings(rankings.filter("month BETWEEN 1 AND 12"))
    return monthly.withColumn("month_no", month_number())


def get_latest_months(rankings: DataFrame) -> DataFrame:
    """Return the sort key of each player's latest month, as input to ``flag_superseded``."""
    sort_key = month_sort_key(col("year"), coalesce("month", lit(BEFORE_ALL_MONTHS)))
    return rankings.groupBy("player_id").agg(F.max(sort_key).alias("_newest"))


def flag_superseded(df: DataFrame, latest_months: DataFrame) -> DataFrame:
    """Add a ``superseded`` flag, true if the player's history is known to contain a later month.

    A null month is neither before nor after another month of the same year, and a row with a null
    year or player id is never superseded.
    """
    sort_key = month_sort_key(col("year"), coalesce("month", lit(AFTER_ALL_MONTHS)))
    is_superseded = coalesce(col("_newest") > sort_key, lit(False))
    joined = skew_join(df, latest_months, ["player_id"], "left")
    return joined.select(*df.columns, is_superseded.alias("superseded"))


def latest_rankings(rankings: DataFrame) -> DataFrame:
    """Return all rows from each player's latest month, including duplicates."""
    flagged = flag_superseded(rankings.drop("rank"), get_latest_months(rankings))
    return flagged.filter("NOT superseded").drop("superseded")


def prefilter_latest_rankings(rankings: DataFrame) -> DataFrame:
    """Prune the history to a small subset with the same ``latest_rankings``.

    Uses a Bloom filter to avoid shuffling the full history.
    """
    with_sort_key = rankings.withColumn(
        "_order", month_sort_key(col("year"), col("month"))
    )
    latest_filter = ["player_id", "_order"], build_bloom_filter(
        get_latest_months(rankings)
    )
    candidates, _ = split_by_bloom_filters(
        with_sort_key, latest_filter, also=isnull("player_id") | isnull("_order")
    )
    return candidates.drop("_order")


def top_latest_ratings(
    rankings: DataFrame, players: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the highest ratings among the latest history rows of known players."""
    candidates = top_per_group(
        latest_rankings(rankings), ["player_id"], leaderboard_order(), limit
    )
    with_names = join_known_players(candidates, players, "name")
    return best(with_names.select("player_id", "name", "rating"), limit)


def yearly_progress(rankings: DataFrame) -> DataFrame:
    """Return each player's highest and lowest rating per year.

    ``delta`` is the range, so it reflects declines as well as gains.
    """
    extremes = rankings.groupBy("player_id", "year").agg(
        F.max("rating").alias("best_rating"), F.min("rating").alias("lowest_rating")
    )
    return extremes.withColumn("delta", col("best_rating") - col("lowest_rating"))


def top_yearly_progress(
    rankings: DataFrame, players: DataFrame, year: int, limit: int = 10
) -> DataFrame:
    """Return the known players with the widest rating range in ``year``."""
    ranges = yearly_progress(rankings.filter(col("year") == year))
    with_names = join_known_players(ranges, players, "name").select(
        "player_id", "name", "delta"
    )
    return best(with_names, limit, "delta")


def rating_trends(rankings: DataFrame) -> DataFrame:
    """Return monthly ratings with a 12-month rolling mean, running peak and year-over-year gain."""
    player_window = Window.partitionBy("player_id").orderBy("month_no")
    prior_year_rating = F.max("rating").over(player_window.rangeBetween(-12, -12))
    return get_calendar_month_ratings(rankings).select(
        *PLAYER_MONTH_KEY,
        "rating",
        avg("rating").over(player_window.rangeBetween(-11, 0)).alias("mean_12m"),
        F.max("rating").over(player_window).alias("peak_rating"),
        (col("rating") - prior_year_rating).alias("yearly_gain"),
    )


def compute_monthly_ranks(
    rankings: DataFrame, players: DataFrame, lazy: bool = False
) -> DataFrame:
    """Return the history rows of known players, each with its own ``rank`` within its month.

    By default the rows are sorted and materialized eagerly. With ``lazy``, ranks are computed by
    counting each time the result is evaluated.
    """
    dated_rows = rankings.filter(HAS_MONTH).select(*PLAYER_MONTH_KEY, "rating")
    if lazy:
        return rank_by_counting(join_known_players(dated_rows, players), MONTH_KEY)
    # Only rows that may belong to an unknown player are shuffled for the join with players.
    unknown_id_filter = build_bloom_filter(
        find_missing_keys(dated_rows, players.select("player_id"))
    )
    maybe_unknown, known = split_by_bloom_filters(
        dated_rows, (["player_id"], unknown_id_filter)
    )
    return rank_by_rating(
        known.union(join_known_players(maybe_unknown, players)), within=MONTH_KEY
    )


def rating_diff(
    rankings: DataFrame,
    players: DataFrame,
    max_gap: int | None = None,
    lazy: bool = False,
) -> DataFrame:
    """Compute the rating gain from every earlier to every later history row of each known player.

    A player with m months produces m(m-1)/2 rows. With ``max_gap``, only rows one to that many
    months apart are joined. With ``lazy``, no data is read until the result is evaluated.
    """
    ratings = rankings.select(*PLAYER_MONTH_KEY, "rating")
    if max_gap is None:
        pairs = _pair_with_later_months(ratings, players, lazy=lazy)
    else:
        pairs = _pair_within_gap(ratings, players, max_gap)
    return pairs.selectExpr(
        "player_id",
        "name",
        "year1",
        "month1",
        "rating1",
        "year2",
        "month2",
        "rating2",
        "rating2 - rating1 AS gain",
    )


def find_skewed_player_ids(df: DataFrame) -> DataFrame:
    """Return the ids of players with more than ``PLAYER_SKEW_THRESHOLD`` rows."""
    return find_hot_keys(
        df.filter("player_id IS NOT NULL"), ["player_id"], PLAYER_SKEW_THRESHOLD
    )


def rank_diff(
    monthly_ranks: DataFrame,
    players: DataFrame,
    cross_year: bool = False,
    rankings: DataFrame | None = None,
    lazy: bool = False,
) -> DataFrame:
    """Compute month-over-month rank gains from the output of ``compute_monthly_ranks``.

    Only consecutive months are compared, and December to January only with ``cross_year``.
    Non-skewed players are joined to their names and paired after one shuffle; skewed players use
    joins that Spark can split. Passing the source ``rankings`` makes skew detection cheaper. With
    ``lazy``, no data is read until the result is evaluated.
    """
    if cross_year:
        monthly_ranks = monthly_ranks.withColumns(
            {"step": month_number(), "year": lit(0)}
        )
    else:
        monthly_ranks = monthly_ranks.withColumn("step", col("month").cast("long"))
    ranks = monthly_ranks.select(*PLAYER_MONTH_KEY, "step", "rank").filter(
        "player_id IS NOT NULL"
    )
    skewed_ids = find_skewed_player_ids(ranks if rankings is None else rankings)
    if not lazy and skewed_ids.isEmpty():
        pairs = _pair_adjacent_by_explode(ranks, players)
    else:
        non_skewed, skewed = split_by_hot_keys(ranks, skewed_ids)
        pairs = _pair_adjacent_by_explode(non_skewed, players).unionByName(
            _pair_adjacent_by_join(skewed, players)
        )
    return pairs.selectExpr(
        "player_id",
        "name",
        "month1",
        "rank1",
        "month2",
        "rank2",
        "rank1 - rank2 AS places_gagnees",
    )


def big_movers(
    monthly_ranks: DataFrame,
    players: DataFrame,
    min_gain: int = 50,
    min_places: int = 10,
) -> DataFrame:
    """Return the month pairs that meet both the rating and rank gain thresholds.

    Takes the output of ``compute_monthly_ranks`` and sorts the result by descending rating gain.
    """
    changes = _pair_with_later_months(monthly_ranks, players, min_gain).selectExpr(
        "player_id",
        "name",
        "rating2 - rating1 AS gain",
        "rank1 AS rank_old",
        "rank2 AS rank_new",
    )
    places_gained = col("rank_old") - col("rank_new")
    # Materialize first, because a global sort reads its input twice.
    movers = materialize(
        changes.filter((col("gain") >= min_gain) & (places_gained >= min_places))
    )
    return movers.orderBy(*leaderboard_order("gain"), "rank_old", "rank_new")


def monthly_movers(
    rankings: DataFrame, players: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each month's largest month-over-month rating gains, with the old and new ranks."""
    ranked = rank_by_rating(
        join_known_players(get_calendar_month_ratings(rankings), players),
        within=MONTH_KEY,
    )
    player_window = Window.partitionBy("player_id").orderBy("month_no")
    changes = (
        ranked.withColumn(
            "before", lag(struct("month_no", "rating", "rank")).over(player_window)
        )
        .filter("before.month_no = month_no - 1")
        .selectExpr(
            *PLAYER_MONTH_KEY,
            "rating - before.rating AS gain",
            "before.rank AS rank_old",
            "rank AS rank_new",
        )
    )
    top_gains = top_per_group(changes, MONTH_KEY, leaderboard_order("gain"), limit)
    return join_known_players(top_gains, players, "name").select(
        *MONTH_KEY, "player_id", "name", "gain", "rank_old", "rank_new"
    )


def _pair_adjacent_by_explode(ranks: DataFrame, players: DataFrame) -> DataFrame:
    """Pair consecutive months of non-skewed players by exploding a per-year array twice."""
    player_years = (
        ranks.repartition("player_id")
        .groupBy("player_id", "year")
        .agg(collect_list(struct("step", "month", "rank")).alias("months"))
    )
    first, second = (
        inline("months").alias(f"step{n}", f"month{n}", f"rank{n}") for n in "12"
    )
    with_names = player_years.join(players.select("player_id", "name"), "player_id")
    pairs = with_names.select("*", first).select("*", second)
    return pairs.filter("year IS NOT NULL AND step2 = step1 + 1").drop(
        "months", "step1", "step2"
    )


def _pair_adjacent_by_join(ranks: DataFrame, players: DataFrame) -> DataFrame:
    earlier = join_known_players(ranks, players, "name").selectExpr(
        "player_id",
        "name",
        "year",
        "step + 1 AS step",
        "month AS month1",
        "rank AS rank1",
    )
    later = ranks.selectExpr(
        "player_id", "year", "step", "month AS month2", "rank AS rank2"
    )
    return skew_join(earlier, later, ["player_id", "year", "step"]).drop("step")


def _pair_with_later_months(
    df: DataFrame, players: DataFrame, min_gain: int | None = None, lazy: bool = False
) -> DataFrame:
    """Pair each row of a known player with their rows from later months, using suffixes 1 and 2.

    Players with more than ``PLAYER_SKEW_THRESHOLD`` rows take a separate skew-aware path, which is
    omitted from the plan if an eager check finds none. With ``min_gain``, rows that cannot reach
    that gain are pruned before pairing.
    """
    df = df.filter("player_id IS NOT NULL AND year IS NOT NULL")
    skewed_ids = find_skewed_player_ids(df)
    names = players.select("player_id", "name")
    if not lazy and skewed_ids.isEmpty():
        return _pair_by_explode(df, names, min_gain)
    non_skewed, skewed = split_by_hot_keys(
        df, skewed_ids if lazy else materialize(skewed_ids)
    )
    non_skewed_pairs = _pair_by_explode(non_skewed, names, min_gain)
    return non_skewed_pairs.unionByName(_pair_by_month_join(skewed, names, min_gain))


def _pair_by_explode(
    df: DataFrame, names: DataFrame, min_gain: int | None
) -> DataFrame:
    """Pair rows of non-skewed players in one shuffle by exploding a per-player array twice."""
    value_columns = df.drop("player_id").columns
    histories = (
        df.repartition("player_id")
        .groupBy("player_id")
        .agg(
            collect_list(struct(*value_columns)).alias("career"),
            F.max("rating").alias("peak"),
        )
    )
    first, second = (
        inline("career").alias(*[c + suffix for c in value_columns]) for suffix in "12"
    )
    earlier = histories.join(names, "player_id").select("*", first)
    if min_gain is not None:
        earlier = earlier.filter(col("peak") - col("rating1") >= min_gain)
    return earlier.select("*", second).filter(_IS_LATER).drop("career", "peak")


def _pair_by_month_join(
    df: DataFrame, names: DataFrame, min_gain: int | None
) -> DataFrame:
    """Join each row to its player's distinct later months, then to the rows of those months.

    This avoids comparing the rows of a heavily duplicated month with each other, and lets Spark
    split skewed partitions in both joins.
    """
    monthly_peaks = df.groupBy(*PLAYER_MONTH_KEY).agg(F.max("rating").alias("peak"))
    # Use a separate join key so this join shares no shuffle with the one that selected the rows.
    sides = _add_column_suffix(df, "1"), _add_column_suffix(monthly_peaks, "2").join(
        names, "player_id"
    )
    left, right = (side.withColumn("career", struct("player_id")) for side in sides)
    candidates = (
        skew_join(left, right.drop("player_id"), ["career"])
        .drop("career")
        .filter(_IS_LATER)
    )
    if min_gain is not None:
        candidates = candidates.filter(col("peak2") - col("rating1") >= min_gain)
    # Wrapping the join key in a struct makes the month comparison null-safe.
    month_key = struct("year2", "month2")
    earlier = candidates.withColumn("later", month_key).drop("year2", "month2", "peak2")
    later = _add_column_suffix(df, "2").withColumn("later", month_key)
    return skew_join(earlier, later, ["player_id", "later"]).drop("later")


def _pair_within_gap(df: DataFrame, players: DataFrame, max_gap: int) -> DataFrame:
    """Return the ``_pair_with_later_months`` pairs that are one to ``max_gap`` months apart."""
    gap = explode(F.slice(sequence(lit(1), lit(max_gap)), 1, max(max_gap, 0)))
    numbered = df.withColumn("month_no", month_number())
    earlier = join_known_players(
        _add_column_suffix(numbered, "1"), players, "name"
    ).withColumn("gap", gap)
    candidates = earlier.withColumn("month_no2", col("month_no1") + col("gap"))
    return skew_join(
        candidates, _add_column_suffix(numbered, "2"), ["player_id", "month_no2"]
    ).filter(_IS_LATER)


def _add_column_suffix(df: DataFrame, suffix: str) -> DataFrame:
    return df.withColumnsRenamed(
        {c: c + suffix for c in df.columns if c != "player_id"}
    )
