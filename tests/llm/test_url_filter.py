"""Tests for URL rules and aliases against hand-written expected results. All URLs are fictitious."""

from urllib.parse import urljoin

from pyspark.sql.functions import col

from stationflow.llm.page_links import extract_aliases, resolve_url
from stationflow.llm.queries import URL_RULES
from stationflow.llm.url_filter import apply_url_rules
from tests.builders import make_df
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm.corpora import PAGE_SCHEMA, make_df_with_conflicting_columns

RULE_SCHEMA = "action string, host string, path string"


def make_canonical_link_page(url: str) -> str:
    return f'<html><head><link rel="canonical" href="{url}"></head></html>'


def test_longest_matching_rule_takes_precedence():
    cases = {
        "http://a.com/": ("a.com", "/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://example.com/en/1?q=/x#y": (
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "ftp://Blog.EXAMPLE.com/en/": (
            "blog.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/2": (
            "m.www.example.com",
            "/en/2",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "://net/fr/a://b\nc": ("net", "/fr/a://b\nc", "net/fr/", "block"),
        "http://É.net?x=/es/": ("É.net", "", None, "allow"),
        "http://a.net/es": ("a.net", "/es", None, "allow"),
        "file:///es/": ("", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(i or None, url, None) for i, url in enumerate(cases)] * 2
    verdicts = apply_url_rules(
        make_df_with_conflicting_columns(PAGE_SCHEMA, pages),
        make_df(RULE_SCHEMA, URL_RULES),
    )
    assert_same_rows(
        verdicts, [(page_id, *cases[url], None) for page_id, url, _ in pages]
    )


def test_block_propagates_to_all_aliases_unless_explicitly_allowed():
    rules = [
        ("block", "BAD.test", None),
        ("allow", "good.test", "/"),
        ("block", "good.test", "/"),
        (None, "test", "/"),
    ]
    pages = {
        "http://mirror.test/a": (
            make_canonical_link_page("https://bad.test/never-crawled"),
            "block",
        ),
        "https://mirror.test/a#top": ("", "block"),
        "http://mirror.test/x/b": (
            '<meta http-equiv=refresh content="0; url=../a">',
            "block",
        ),
        "http://mirror.test/a?page=2": (None, "allow"),
        "http://good.test/": (make_canonical_link_page("//mirror.test/x/b"), "allow"),
        "http://beyond.test/": (make_canonical_link_page("http://good.test"), "block"),
        "http://hop.test/0": (None, "block"),
        "http://loop.test/1": (make_canonical_link_page("2"), "allow"),
        "http://loop.test/2": (make_canonical_link_page("1"), "allow"),
        None: (make_canonical_link_page("http://bad.test/"), "allow"),
    }
    redirects = [
        (f"http://hop.test/{hop}", f"http://hop.test/{hop + 1}") for hop in range(20)
    ]
    redirects += [("http://hop.test/20", "http://beyond.test/")]
    redirects += [(None, "http://loop.test/1"), (None, "http://bad.test/")]
    verdicts = apply_url_rules(
        make_df(
            PAGE_SCHEMA,
            [
                (page_id, url, html)
                for page_id, (url, (html, _)) in enumerate(pages.items())
            ],
        ),
        make_df(RULE_SCHEMA, rules),
        make_df("origin string, target string", redirects),
    )
    blocked_alias_by_verdict = {
        "block": "https://bad.test/never-crawled",
        "allow": None,
    }
    expected = [
        (page_id, verdict, blocked_alias_by_verdict[verdict])
        for page_id, (_, verdict) in enumerate(pages.values())
    ]
    assert (
        to_sorted_rows(verdicts.select("page_id", "verdict", "blocked_alias"))
        == expected
    )


def test_extracts_aliases_from_canonical_links_and_meta_refresh():
    cases = {
        "<LINK HREF='/a?x=1&amp;y=2' REL=Canonical>": ["/a?x=1&y=2"],
        "<link\nrel='alternate canonical' data-href=no href=b />": ["b"],
        """<meta content="5;URL='/c'" http-equiv="Refresh">""": ["/c"],
        '<meta http-equiv="refresh" content="30"><link rel="stylesheet" href="s.css"><a rel=canonical href=a>': [],
        f"<!-- {make_canonical_link_page('old')} --><script>x = '{make_canonical_link_page('quoted')}'</script>{make_canonical_link_page('new') * 2}": [
            "new"
        ],
        "<p>text</p>" * 100_000
        + make_canonical_link_page("late")
        + "<link <!--" * 50_000: ["late"],
        make_canonical_link_page(""): [],
        None: None,
    }
    actual = make_df("number int, html string", enumerate(cases)).select(
        "number", extract_aliases("html")
    )
    assert to_sorted_rows(actual) == list(enumerate(cases.values()))


def test_resolve_url_matches_urljoin():
    bases = ["https://a.test/b/c/d?q=1/2", "http://a.test"]
    references = [
        "e",
        "./e/",
        "../e?x=../1#f",
        "../../../e",
        "..",
        ".",
        "e/../f",
        "/e",
        "//b/e",
        "?r=2",
        "ftp://c/",
    ]
    pairs = [(base, reference) for base in bases for reference in references]
    actual = make_df("base string, reference string", pairs).select(
        "*", resolve_url(col("base"), col("reference"))
    )
    assert_same_rows(actual, [(*pair, urljoin(*pair)) for pair in pairs])


def test_handles_empty_page_or_rule_table():
    assert (
        to_sorted_rows(
            apply_url_rules(make_df(PAGE_SCHEMA, []), make_df(RULE_SCHEMA, URL_RULES))
        )
        == []
    )
    verdicts = apply_url_rules(
        make_df(PAGE_SCHEMA, [(1, "http://a.test/", make_canonical_link_page("/b"))]),
        make_df(RULE_SCHEMA, []),
    )
    assert to_sorted_rows(verdicts) == [(1, "a.test", "/", None, "allow", None)]
