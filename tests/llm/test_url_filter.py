"""All hostnames in these tests are fictional."""

import itertools
from fnmatch import fnmatchcase

from gradyield.llm.url_filter import index_rules, classify_urls
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_tuples


def make_pages(spark, rows):
    return add_conflicting_columns(make_df(spark, "page_id long, url string", rows))


def rules(spark, rows):
    return add_conflicting_columns(
        make_df(spark, "host string, path string, verdict string", rows)
    )


def test_token_index_lookup_matches_brute_force(spark):
    rule_rows = [
        ("test", "/", "allow"),
        ("a.test", "/en/1", "block"),
        ("a.test", "/en/1", "allow"),
        ("ad*.test", "", "block"),
        ("*", "/*.exe", "block"),
        ("b.a.test", "/e*/c++", "allow"),
    ]
    hosts = ["test", "a.test", "b.a.test", "ba.test", "a-test", "ads.test"]
    hosts += ["a.test.invalid", "a.test:80"]
    paths = ["", "/", "/en/1", "/en/12", "/EN/1", "/x/en/1", "/en/c++", "/en/c"]
    paths += ["/a.test/", "/x.exe"]
    urls = list(itertools.product(hosts, paths))

    def brute_force_classify(host, path):
        matching_rules = [
            (-len(h + p), verdict != "block", h + p, verdict)
            for h, p, verdict in rule_rows
            if fnmatchcase(f".{host}", f"*.{h}") and fnmatchcase(path, f"{p}*")
        ]
        return min(matching_rules)[2:] if matching_rules else (None, "allow")

    pages = make_pages(
        spark, [(n, f"https://{host}{path}") for n, (host, path) in enumerate(urls)]
    )
    expected = [(n, *url, *brute_force_classify(*url)) for n, url in enumerate(urls)]
    assert_same_rows(classify_urls(pages, rules(spark, rule_rows)), expected)


def test_rule_is_indexed_by_its_rarest_complete_token(spark):
    tokens = make_df(
        spark, "token string", [(x,) for x in "test test test a a en".split()]
    )
    rule_rows = [("a.test", "/en/rare", "block"), ("*", "/x", "block")]
    index = index_rules(rules(spark, rule_rows), tokens)
    assert dict(collect_tuples(index, "rule", "token")) == {
        "a.test/en/rare": "en",
        "*/x": "",
    }


def test_handles_edge_case_urls_and_rules(spark):
    long_path = "/" + "a." * 50_000
    page_rows = [
        (1, None),
        (2, "a.test/"),
        (None, "HTTP://É.A.Test?to=http://b.test/#x"),
        (3, "x://a.test/P#q/r"),
        (3, "x://a.test/P#q/r"),
        (4, f"x://a.test{long_path}"),
    ]
    rule_rows = [
        ("A.test", None, "allow"),
        (None, "/", "allow"),
        ("a.test", "/P", None),
    ]
    assert_same_rows(
        classify_urls(
            make_pages(spark, page_rows), rules(spark, rule_rows * 2), default="block"
        ),
        [
            (1, "", "", None, "block"),
            (2, "", "", None, "block"),
            (None, "É.a.test", "", "a.test", "allow"),
            *[(3, "a.test", "/P", "a.test", "allow")] * 2,
            (4, "a.test", long_path, "a.test", "allow"),
        ],
    )


def test_handles_empty_inputs(spark):
    assert classify_urls(
        make_pages(spark, []), rules(spark, [("test", "/", "block")])
    ).isEmpty()
    result = classify_urls(make_pages(spark, [(1, "x://test/")]), rules(spark, []))
    assert_same_rows(result, [(1, "test", "/", None, "allow")])
