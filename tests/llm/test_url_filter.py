"""Tests for URL classification against a brute-force scan of all rules."""

import random
import re

import pytest
from pyspark.sql.functions import xxhash64

from ranktide.llm.queries import URL_RULES, url_verdicts
from ranktide.llm.url_filter import UrlRules, classify_urls
from tests.llm.corpora import collect_by_id, read_sample_rows, with_conflicting_columns


def pages(spark, urls):
    return with_conflicting_columns(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    )


def create_rules_df(spark, rules):
    return spark.createDataFrame(rules, "verdict string, host string, path string")


def compute_expected_verdict(url: str | None, rules) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_classifies_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://example.com",
        "http://example.com?x=/en/",
        "x://com/",
    ]
    urls += [
        "HTTP://WWW.Example.COM/en/1",
        "http://a.www.example.com/en/",
        "http://myexample.com/en/",
    ]
    urls += [
        "http://example.com/EN/",
        "http://example.com/en",
        "http://example.com:80/en/",
        "http://a.net/es/#b://c",
    ]
    urls += [
        "http://a.org/?u=http://b.net/fr/",
        "http://" + "a." * 50_000 + "net/fr/" + "b" * 100_000,
    ]
    urls += ["s://É.net/fr/é", "http://.net/es/\n"]
    actual = collect_by_id(
        classify_urls(
            pages(spark, urls * 2), UrlRules.publish(create_rules_df(spark, URL_RULES))
        )
    )
    assert [actual[i][1:] for i in range(2 * len(urls))] == [
        compute_expected_verdict(url, URL_RULES) for url in urls * 2
    ]


@pytest.mark.parametrize(
    "digest", [xxhash64, lambda key: xxhash64(key) % 5], ids=["whole", "colliding"]
)
def test_matches_rules_across_multiple_shards(spark, digest):
    rng = random.Random(1)

    def generate_host_and_path(max_labels: int, max_depth: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abc", k=rng.randint(2, max_labels)))
        return host, "".join(
            rng.choices(["/x", "/y", "/"], k=rng.randint(0, max_depth))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(4, 3))
        for _ in range(200)
    ]
    urls = ["http://" + "".join(generate_host_and_path(5, 4)) for _ in range(600)]
    published_rules = UrlRules.publish(
        create_rules_df(spark, rules), digest, shard_bytes=1_500
    )
    actual = collect_by_id(classify_urls(pages(spark, urls), published_rules))
    assert len(published_rules.table.files) > 2
    assert [actual[i][1:] for i in range(len(urls))] == [
        compute_expected_verdict(url, rules) for url in urls
    ]


def test_handles_edge_case_rules_and_empty_tables(spark):
    rules = [
        ("block", "A.org", None),
        ("block", "b.org", "x"),
        ("block", None, "/"),
        (None, "c.org", "/"),
    ]
    pages_df = pages(
        spark, ["http://a.org", "http://b.org/xy", "http://b.orgx", "http://c.org/"]
    )
    published_rules = UrlRules.publish(create_rules_df(spark, rules))
    assert [
        row.rule for row in sorted(classify_urls(pages_df, published_rules).collect())
    ] == ["a.org", "b.org/x", None, None]
    assert classify_urls(pages(spark, []), published_rules).collect() == []
    unmatched_df = classify_urls(
        pages_df, UrlRules.publish(create_rules_df(spark, [])), default="block"
    )
    assert {row[3:] for row in unmatched_df.collect()} == {(None, "block")}


def test_url_verdicts_query_matches_brute_force(spark, sample_dir):
    expected = [
        (page["page_id"], *compute_expected_verdict(page["url"], URL_RULES))
        for page in read_sample_rows("pages")
    ]
    assert sorted(map(tuple, url_verdicts(spark, sample_dir).collect())) == sorted(
        expected
    )
