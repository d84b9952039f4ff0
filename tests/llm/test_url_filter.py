import random
import re

import pytest

from loadgate.llm import queries
from loadgate.llm.url_filter import classify_urls
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import read_sample_rows, with_conflicting_columns


def run_url_filter(spark, pages, rules, **options):
    pages = with_conflicting_columns(make_df(spark, "page_id long, url string", *pages))
    return classify_urls(
        pages, make_df(spark, "rule string, verdict string", *rules), **options
    )


def reference_url_verdict(page_id, url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matches = [(-1, 0, "allow", None)]
    for rule, verdict in rules:
        domain, slash, path_prefix = rule.partition("/")
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + path_prefix):
            matches.append((domain.count("."), len(slash + path_prefix), verdict, rule))
    *_, verdict, rule = max(matches)
    return page_id, host, path, rule, verdict


def test_matches_reference_on_sample_table(spark, data_dir):
    pages = read_sample_rows(data_dir, "pages", "page_id", "url")
    expected = [reference_url_verdict(*page, queries.URL_RULES) for page in pages]
    assert_same_rows(queries.url_verdicts(spark, data_dir), expected)


@pytest.mark.parametrize("rules_per_trie", [1000, 25])
def test_trie_matches_linear_rule_scan(spark, rules_per_trie):
    rng = random.Random(0)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host + "".join(
            rng.choices(["/", "/x", "/xy", "/y"], k=rng.randint(0, 3))
        )

    rules = [
        (random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    pages = [(n, f"http://{random_host_and_path()}") for n in range(1500)]
    expected = [reference_url_verdict(*page, rules) for page in pages]
    assert_same_rows(
        run_url_filter(spark, pages, rules, rules_per_trie=rules_per_trie), expected
    )


def test_edge_case_urls(spark):
    urls = [
        None,
        "",
        "a.net/",
        "://",
        "http://a.net",
        "HTTP://É.EXAMPLE.NET/en/?x=/#y",
        "x://a.net?/",
        "x://anet/",
    ]
    urls += [
        "x://example.net/EN/",
        "x://a.net:80/",
        "a?b://c.net/\nd://e",
        f"x://{'a.' * 50_000}net{'/b' * 50_000}",
    ]
    pages = [*enumerate(urls), (4, urls[4]), (None, "x://a.org/fr/")]
    expected = [reference_url_verdict(*page, queries.URL_RULES) for page in pages]
    assert_same_rows(
        run_url_filter(spark, pages, queries.URL_RULES, bare_hosts=False), expected
    )


def test_userinfo_port_and_trailing_dot_do_not_bypass_rules(spark):
    pages = enumerate(
        [
            "x://me:word@bad.test/",
            "x://bad.test:8080/",
            "x://bad.test./",
            "x://bad.test@good.test/",
        ]
    )
    verdicts = (
        run_url_filter(spark, pages, [("BAD.test", "block"), (None, None)])
        .orderBy("page_id")
        .collect()
    )
    assert [row.verdict for row in verdicts] == ["block", "block", "block", "allow"]


def test_empty_tables_and_unknown_verdicts(spark):
    assert run_url_filter(spark, [], queries.URL_RULES).collect() == []
    assert run_url_filter(spark, [(1, "x://a/")], [], default="block").collect() == [
        (1, "a", "/", None, "block")
    ]
    with pytest.raises(Exception, match="neither allow nor block"):
        run_url_filter(spark, [], [("a/", "deny")])
