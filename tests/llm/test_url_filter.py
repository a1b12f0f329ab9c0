"""Test URL rules against reference SQL and handwritten cases, and model accuracy on held-out synthetic URLs."""

from itertools import permutations

import pytest
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from fundtrail.llm import jobs, statements
from fundtrail.llm.url_filter import ALLOW, BLOCK, Rule, fit_url_model, classify_urls
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.building import (
    assert_matches_statement,
    get_physical_plan,
    with_clashing_columns,
)

TOPICS = {
    True: "casino poker slots bonus pills cheap warez keygen".split(),
    False: "news weather library school museum history garden recipes".split(),
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (f"https://{first}-{second}.example.{tld}/{path}", blocked)
        for blocked, keywords in TOPICS.items()
        for first, second in permutations(keywords, 2)
        for tld, path in (("com", ""), ("net", first), ("org", "index.html"))
    ]
    return make_df(spark, "url string, blocked boolean", rows)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_url_model(labelled)


def make_urls_df(spark, urls):
    return with_clashing_columns(make_df(spark, "url string", [(url,) for url in urls]))


def test_job_matches_reference_sql_without_shuffle_or_udf(spark, sample_dir, labelled):
    result_df = jobs.url_verdicts(spark, sample_dir, labelled)
    assert_matches_statement(result_df, statements.DECIDING_URL_RULES, sample_dir)
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Exchange", "Python", "from_json")
    )


def test_longest_matching_rule_takes_precedence(spark, model):
    cases = {
        "http://Casino.Example.NET/en/Ä?x=/de/": (
            "casino.example.net",
            "/en/Ä",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://noexample.net/en/": ("noexample.net", "/en/", "net/", BLOCK),
        "http://news.example.net#/a": ("news.example.net", "", None, ALLOW),
        "a://news.example.org/go/http://x.net/": (
            "news.example.org",
            "/go/http://x.net/",
            None,
            ALLOW,
        ),
        "https://best-casino-bonus.example.com/": (
            "best-casino-bonus.example.com",
            "/",
            None,
            BLOCK,
        ),
    }
    classified_df = classify_urls(
        make_urls_df(spark, cases), model, jobs.URL_RULES
    ).select("url", "host", "path", "rule", "verdict")
    assert_rows_equal(
        classified_df, [(url, *expected) for url, expected in cases.items()]
    )


def test_block_rule_takes_precedence_on_equal_length(spark, model):
    rules = [Rule(ALLOW, "a.example", "/"), Rule(BLOCK, "example", "/ab")]
    assert (
        classify_urls(make_urls_df(spark, ["x://a.example/ab"]), model, rules)
        .first()
        .verdict
        == BLOCK
    )


def test_held_out_accuracy(labelled):
    is_held_out = pmod(xxhash64("url"), lit(4)) == 0
    classified_df = classify_urls(
        labelled.filter(is_held_out), fit_url_model(labelled.filter(~is_held_out))
    )
    assert (
        classified_df.agg(
            avg(((col("verdict") == BLOCK) == col("blocked")).cast("int"))
        ).first()[0]
        > 0.95
    )


def test_model_learns_host_and_path_features_from_training_data(spark):
    rows = [
        (f"http://{host}{n}.example/{path}/{n}", "zq" in host + path)
        for n in range(20)
        for host, path in (("zqzq", "page"), ("home", "zqxzq"), ("home", "page"))
    ]
    custom_model = fit_url_model(
        make_df(
            spark, "url string, blocked boolean", [*rows, (None, True), ("x://a", None)]
        )
    )
    urls = [
        "http://zqzq.example/page/",
        "http://home.example/zqxzq/",
        "http://home.example/page/",
    ]
    assert_rows_equal(
        classify_urls(make_urls_df(spark, urls), custom_model).select("url", "verdict"),
        list(zip(urls, [BLOCK, BLOCK, ALLOW])),
    )


def test_handles_edge_cases(spark, model):
    long_path = "/é" * 100_000
    urls = [None, "", "example.net/en/", "", f"http://a.net{long_path}"]
    classified_df = classify_urls(make_urls_df(spark, urls), model, jobs.URL_RULES)
    expected = [("", "", None, "extra")] * 4 + [("a.net", long_path, "net/", "extra")]
    assert_rows_equal(classified_df.select("host", "path", "rule", "row"), expected)
    assert (
        classified_df.filter("host = ''")
        .select("verdict", "block_score")
        .distinct()
        .dropna()
        .count()
        == 1
    )


def test_handles_empty_input_and_empty_training_data(spark, model):
    assert classify_urls(make_urls_df(spark, []), model).isEmpty()
    untrained_model = fit_url_model(make_df(spark, "url string, blocked boolean", []))
    assert_rows_equal(
        classify_urls(
            make_urls_df(spark, ["http://a.example/"]), untrained_model
        ).select("verdict", "block_score"),
        [(ALLOW, 0.5)],
    )
