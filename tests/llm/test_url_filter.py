"""Tests for URL rule matching and template tree classification of unseen URLs. All sites are fictitious."""

import re

import pytest
from pyspark.sql.functions import col

from civicdesk.llm.queries import URL_RULES
from civicdesk.llm.url_filter import fit_template_tree, classify_urls, looks_like_spam
from civicdesk.operators import skew
from tests.llm.corpus import LONG_TEXT, make_documents_df, prose
from tests.support import get_physical_plan, collect_tuples


def fit(spark, rows, **options):
    return fit_template_tree(
        make_documents_df(spark, rows, "url string, bad boolean"), col("bad"), **options
    )


def run_url_filter(spark, tree, urls, *columns, rules=()):
    result_df = classify_urls(
        make_documents_df(spark, urls, "page_id long, url string"), tree, rules
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    return collect_tuples(result_df.orderBy("page_id").select(*columns))


@pytest.mark.parametrize("max_broadcast", [skew.MAX_BROADCAST_BYTES, 0])
def test_templates_generalize_to_new_urls(spark, monkeypatch, max_broadcast):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_broadcast)
    names = sorted(set(prose("users", 60).split()))
    rows = [(f"http://a.example/en/{n}.html", n % 10 == 0) for n in range(60)]
    rows += [(f"http://a.example/fr/{n}.html", n % 9 == 0) for n in range(40)]
    rows += [(f"http://a.example/ads/{n:016x}", n != 3) for n in range(30)]
    rows += [(f"http://a.example/user/{name}", True) for name in names] + [
        ("http://a.example/user/help", False)
    ] * 8
    rows += [(f"http://a.example/unread/{n}", None) for n in range(20)]
    rows += [(f"http://b.example/ads/{n}", False) for n in range(10)] + [
        ("http://c.example/x", True),
        (None, True),
    ]
    rows += [(f"http://b.example/ads/{n:032x}", True) for n in range(10)]
    rows += [(f"http://spam.example/{name}", True) for name in names]
    expected = {
        "http://a.example/en/777.html": ("/~en/{n}.html", "allow"),
        "https://A.example/fr//778.html?q=1": ("/~en/{n}.html", "allow"),
        "http://a.example/ads/00ff00ff00ff00ff00ff": ("/~user/*", "block"),
        "http://a.example/user/newcomer": ("/~user/*", "block"),
        "http://a.example/user/help/and/deeper": ("/~user/*", "block"),
        "http://a.example/user/help": ("/~user/help", "allow"),
        "http://a.example/unread/1": ("/unread/{n}", "allow"),
        "http://b.example/ads/55": ("/ads/{n}", "allow"),
        "http://b.example/ads/00ff00ff00ff00ff00ff": ("/ads/{id}", "block"),
        "http://c.example/x": ("/*", "allow"),
        "http://spam.example/a/b": ("/*/*", "block"),
        "http://unknown.example": ("", "allow"),
    }
    assert run_url_filter(
        spark, fit(spark, rows), expected, "template", "verdict"
    ) == list(expected.values())


def test_bad_share_is_smoothed_towards_host_prior_and_deep_paths_are_not_merged(spark):
    rows = [("http://a.example/x/y/good", False)] * 6 + [
        ("http://a.example/x/y/bad", True)
    ] * 12
    host_prior = (12 + 2 * 0.1) / 20
    actual = run_url_filter(
        spark, fit(spark, rows, max_depth=2), [rows[0][0], rows[-1][0]], "bad_share"
    )
    assert [share for (share,) in actual] == pytest.approx(
        [2 * host_prior / 8, (12 + 2 * host_prior) / 14]
    )


def test_distinguishes_branches_at_any_depth(spark):
    slugs = sorted(set(prose("slugs", 40).split()))
    base_url = "http://a.example/a/b/c/d/e"
    rows = [
        (f"{base_url}/{branch}/{slug}", branch == "casino")
        for branch in ("casino", "news")
        for slug in slugs
    ]
    rows += [("http://a.example/a/b", True)] * 9 + [
        ("http://b.example" + "/x" * 5000, False)
    ]
    expected = {
        f"{base_url}/casino/unseen": ("/a/b/c/d/e/casino/*", "block"),
        f"{base_url}/news/unseen": ("/a/b/c/d/e/news/*", "allow"),
        "http://a.example/a/b": ("/a/b", "block"),
        rows[-1][0]: ("/*" * 5000, "allow"),
    }
    assert run_url_filter(
        spark, fit(spark, rows), expected, "template", "verdict"
    ) == list(expected.values())


def test_rule_matching_handles_edge_case_urls(spark):
    expected = {
        "http://WWW.Example.NET/en/É?x=/de/": (
            "www.example.net",
            "/en/É",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/1": ("badexample.net", "/en/1", "net/", "block"),
        "ftp://net/#/en/": ("net", "/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.com/de/a://b.org/fr/": (
            "example.com",
            "/de/a://b.org/fr/",
            "example.com/de/",
            "block",
        ),
        "http://example.com/DE/\n": ("example.com", "/DE/\n", None, "allow"),
        "://É.org/fr/"
        + "a/" * 50_000: ("É.org", "/fr/" + "a/" * 50_000, "org/fr/", "allow"),
        "example.net/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    tree = fit(spark, [])
    rows = [*enumerate(expected), (9, None), (None, None)]
    actual = run_url_filter(
        spark, tree, rows, "host", "path", "rule", "verdict", rules=URL_RULES
    )
    assert (
        actual == [expected[None], *expected.values(), expected[None]]
        and run_url_filter(spark, tree, [], "rule") == []
    )


def test_spam_label_uses_only_visible_text(spark):
    pages = [
        "<p>Best CASINO</p>",
        "<script>casino()</script><a id=poker>Alphabets</a>",
        "a$$$ b###",
        "",
        None,
    ]
    labels_df = (
        make_documents_df(spark, [*pages, LONG_TEXT])
        .orderBy("doc_id")
        .select(looks_like_spam(col("text")))
    )
    assert [label for (label,) in collect_tuples(labels_df)] == [
        True,
        False,
        True,
        False,
        None,
        False,
    ]
