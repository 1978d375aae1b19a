"""Tests for URL rules and path templates, using synthetic URLs."""

import pytest

from fleetlens.llm.jobs import URL_RULES
from fleetlens.llm.url_filter import Rule, TreeSettings, filter_urls, with_rules
from tests.llm.corpus import collect_by_id, make_df

LABELS_SCHEMA = "url string, bad boolean"


def make_pages_df(spark, urls):
    return make_df(spark, [(url,) for url in urls], "url string")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://A.Example.COM/en/X?q=/#f": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/1": ("myexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?u=http://a.net/es/": ("example.com", "", None, None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
        "://net/fr/a\nb#c": ("net", "/fr/a\nb", "net/fr/", "block"),
        "http://É.net/es": ("É.net", "/es", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = with_rules(make_pages_df(spark, expected), URL_RULES)
    assert collect_by_id(result_df, "host", "path", "rule", "rule_verdict") == expected


def test_labels_generalize_to_urls_with_same_template(spark):
    def make_labels(section: str, n_urls: int, n_bad: int) -> list[tuple]:
        return [(f"http://a.org/{section}/{n}.html", n < n_bad) for n in range(n_urls)]

    labels = (
        make_labels("casino", 10, 10)
        + make_labels("news", 10, 0)
        + [("http://a.org/few/1", True)]
    )
    labels += [
        (f"http://b.org/{lang}/{n}", n > 0) for lang in ("de", "en") for n in range(8)
    ]
    labels += [
        (f"http://c.org/{user}/pills", True) for user in ("ann", "bob", "cy", "di")
    ]
    labels += [
        (f"http://c.org/{user}/blog", False) for user in ("ann", "bob", "cy", "di")
    ]
    expected = {
        "http://a.org/casino/999.html": ("/casino/#.html", 10.4 / 12, "block"),
        "http://a.org/casino/777.html": ("/casino/#.html", 10.4 / 12, "allow"),
        "http://a.org/news/999.html": ("/news/#.html", 0.4 / 12, "allow"),
        "http://a.org/few/2": ("/few/#", 1.4 / 3, "allow"),
        "http://a.org/few/3": ("/few/#", 1.4 / 3, "allow"),
        "http://b.org/en/0123456789abcdef0123": ("/*/#", 14.4 / 18, "block"),
        "http://c.org/eve/pills": ("/*/pills", 4.4 / 6, "block"),
        "http://c.org/eve/blog": ("/*/blog", 0.4 / 6, "allow"),
        "http://other.org/casino/1.html": ("/*/*", 0.2, "allow"),
    }
    rules = [Rule("allow", "a.org", "/casino/777")]
    verdicts_df = filter_urls(
        make_pages_df(spark, expected), make_df(spark, labels * 2, LABELS_SCHEMA), rules
    )
    actual = collect_by_id(verdicts_df, "template", "purity", "verdict")
    assert actual == {url: pytest.approx(result) for url, result in expected.items()}


def test_assigns_verdict_to_all_edge_case_urls(spark):
    urls = [None, None, "", "junk", "http://", "http://a.org" + "/x" * 20_000]
    urls += ["http://a.org"] * 3
    labels = [(None, True), ("junk", True), ("http://a.org", None)] * 9
    colliding_columns = [
        f"7 AS {name}" for name in ("_leaf", "shape", "host", "verdict")
    ]
    pages_df = make_pages_df(spark, urls).selectExpr("*", *colliding_columns)
    verdicts_df = filter_urls(
        pages_df,
        make_df(spark, labels, LABELS_SCHEMA),
        settings=TreeSettings(max_depth=2),
    )
    actual = [
        (row.verdict, row.purity, row["_leaf"], row.shape)
        for row in verdicts_df.collect()
    ]
    assert actual == [("allow", 0.2, 7, 7)] * len(urls)
    assert (
        filter_urls(
            make_pages_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
        ).collect()
        == []
    )
