"""Allow or block URLs by host and path rules, without joining the pages to the rules.

Each URL is expanded into the few candidate keys (a host suffix plus a path prefix) that could match
a rule. One Bloom filter cascade, built over all keys in the corpus, identifies which keys are
rules. A second, built over the rules, identifies which of those block. Pages are scanned but never
shuffled, so host skew adds no cost. Only built-in Spark functions are used.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from rookledger.llm.bloom_cascade import MAX_BITS, build_cascade

ALLOW, BLOCK = "allow", "block"

# Maximum distinct (host depth, path length) pairs in the rules. Each adds a candidate key per URL.
MAX_SHAPES = 10_000

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, max_bits: int = MAX_BITS
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule``, and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains when its path, which is empty or starts with a slash, is a prefix of the URL's path.
    The longest match wins, with ties going to the longer host. A rule listed with both verdicts
    blocks, a rule without a host is ignored, and a null path is treated as empty.

    Hosts are compared after lowercasing A-Z, with no other normalisation and including the port. A
    URL that is null or has no ``://`` gets an empty host and path. If no rule matches, ``rule`` is
    null and the verdict is ``default``. All rows, including duplicates, and all other columns are
    preserved; existing columns with the four output names are replaced.
    """
    rules = rules.filter(col("host") != "").select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    candidate_keys = _keys(_collect_rule_shapes(rules))
    keyed_rules = rules.select(concat("host", "path").alias("key"), "verdict")

    url = coalesce(col("url").cast("string"), lit(""))
    parsed_df = pages.withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH, 2),
        }
    )
    rule_filter = build_cascade(
        keyed_rules,
        parsed_df.select(explode_outer(candidate_keys).alias("key")),
        max_bits,
    )
    block_filter = build_cascade(
        keyed_rules.filter(col("verdict") == BLOCK), keyed_rules, max_bits
    )

    matched_df = parsed_df.withColumn(
        "rule", get(F.filter(candidate_keys, lambda key: rule_filter.contains(key)), 0)
    )
    verdict = when(col("rule").isNull(), default).when(
        block_filter.contains(col("rule")), BLOCK
    )
    return matched_df.withColumn("verdict", verdict.otherwise(ALLOW))


def _collect_rule_shapes(rules: DataFrame) -> list[tuple[int, int]]:
    """Collect the distinct (host label count, path length) pairs in the rules."""
    shapes = (
        rules.select(_count_host_labels(col("host")), length("path"))
        .distinct()
        .take(MAX_SHAPES + 1)
    )
    if len(shapes) > MAX_SHAPES:
        raise ValueError(f"the rules have more than {MAX_SHAPES} shapes")
    return sorted(map(tuple, shapes))


def _keys(shapes: list[tuple[int, int]]) -> Column:
    """Build the candidate keys for a row's ``host`` and ``path``, in rule precedence order."""
    host, path = col("host"), col("path")

    def build_ranked_key(shape: Column) -> Column:
        suffix = call_function("substring_index", host, lit("."), -shape[0])
        key = concat(suffix, left(path, shape[1]))
        return struct(
            length(key).alias("size"), shape[0].alias("labels"), key.alias("key")
        )

    all_shapes = from_json(
        lit(str([list(shape) for shape in shapes])), "array<array<int>>"
    )
    applicable_shapes = F.filter(
        all_shapes,
        lambda s: (s[0] <= _count_host_labels(host)) & (s[1] <= length(path)),
    )
    return sort_array(transform(applicable_shapes, build_ranked_key), asc=False)["key"]


def _count_host_labels(host: Column) -> Column:
    return length(host) - length(replace(host, lit("."))) + 1


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
