"""Test URL filtering rules and the underlying Bloom filter cascade. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, expr

from rookledger.llm.bloom_cascade import build_cascade
from rookledger.llm.jobs import URL_RULES, url_verdicts
from rookledger.llm.url_filter import apply_url_rules
from tests.llm.corpus import with_conflicting_columns
from tests.support import in_order, get_physical_plan, read_rows, collect_sorted_rows

RESULT_COLUMNS = "page_id", "host", "path", "rule", "verdict"


def reference_verdict(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + prefix), len(rule_host), verdict, rule_host + prefix)
        for verdict, rule_host, prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def make_rules_df(spark, rules):
    return spark.createDataFrame(rules, "verdict string, host string, path string")


def test_cascade_is_exact_over_its_universe(spark):
    universe_df = spark.range(60_000).select(
        "id", col("id").cast("string").alias("key")
    )
    cascade = build_cascade(universe_df.filter("id % 10 = 0"), universe_df)
    assert len(cascade.levels) > 3
    assert sum(len(level.words) for level in cascade.levels) * 64 < 16 * 6_000
    assert universe_df.filter(
        cascade.contains(col("key")) != expr("id % 10 = 0")
    ).isEmpty()


def test_rejects_oversized_cascade(spark):
    keys_df = spark.range(1_000).selectExpr("string(id) AS key")
    with pytest.raises(ValueError, match="bits"):
        build_cascade(keys_df, keys_df, max_bits=640)


def test_example_urls_have_expected_verdicts(spark):
    cases = {
        "http://WWW.Example.ORG/es/x?q": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "x://É.com/de/\n://b": ("É.com", "/de/\n://b", "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_pages_df(spark, list(cases))
    verdicts_df = apply_url_rules(
        with_conflicting_columns(pages_df.union(pages_df)), spark.sql(URL_RULES)
    )
    expected = [(page_id, *row) for page_id, row in enumerate(cases.values())]
    assert collect_sorted_rows(verdicts_df, *RESULT_COLUMNS) == in_order(2 * expected)
    assert verdicts_df.head()["a.b"] == "other"


def test_overlapping_rules_match_linear_scan(spark):
    rng = random.Random(1)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("ab/.", k=4)))[: rng.randint(0, 5)]

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(300)
    ]
    urls = ["http://" + "".join(random_host_and_path()) for _ in range(3_000)]
    urls.append("http://" + "a." * 50_000 + "b/" + "a" * 100_000)
    verdicts_df = apply_url_rules(
        make_pages_df(spark, urls),
        make_rules_df(spark, [*rules, ("block", None, None)]),
    )
    expected = [
        (page_id, *reference_verdict(url, rules)) for page_id, url in enumerate(urls)
    ]
    assert collect_sorted_rows(verdicts_df, *RESULT_COLUMNS) == expected


def test_handles_empty_rules_and_empty_pages(spark):
    verdicts_df = apply_url_rules(
        make_pages_df(spark, ["http://a.org/"]),
        make_rules_df(spark, []),
        default="block",
    )
    assert collect_sorted_rows(verdicts_df, "rule", "verdict") == [(None, "block")]
    assert (
        apply_url_rules(make_pages_df(spark, []), spark.sql(URL_RULES)).collect() == []
    )


def test_job_uses_single_scan_without_joins_or_python_udfs(spark, sample_dir):
    verdicts_df = url_verdicts(spark, sample_dir)
    rules = spark.sql(URL_RULES).collect()
    pages = read_rows(sample_dir, "pages")
    expected = [
        (page["page_id"], *reference_verdict(page["url"], rules)) for page in pages
    ]
    assert collect_sorted_rows(verdicts_df) == in_order(expected)
    assert not re.search(
        "Join|Exchange|Python|Arrow|html", get_physical_plan(verdicts_df)
    )
