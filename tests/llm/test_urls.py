import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm.queries import ALLOWED_URLS, BLOCKED_URLS, url_verdicts
from candlemill.llm.queries_sql import URL_VERDICTS
from candlemill.llm.urls import RuleTrie, apply_url_rules
from tests.llm.support import collect_by_id, create_text_df, get_physical_plan
from tests.support.sql import assert_matches_duckdb

HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.just("") | st.text("ab/", max_size=5).map("/".__add__)


def test_url_verdicts_match_reference_join_without_shuffle(spark, corpus, corpus_sql):
    result_df = url_verdicts(spark, corpus)
    assert "Exchange" not in get_physical_plan(
        result_df
    ) and "html" not in get_physical_plan(result_df)
    assert_matches_duckdb(result_df, corpus_sql.sql(URL_VERDICTS))


def test_handles_edge_case_urls(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://M.Example.NET/en/x?a=/b#c": (
            "m.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://anexample.net/en/": ("anexample.net", "/en/", "net/", "block"),
        "http://example.net?to=http://a.org/fr/": ("example.net", "", None, "allow"),
        "http://Ä.org/fr/\n": ("Ä.org", "/fr/\n", "org/fr/", "allow"),
        "://net/" + "a/" * 100_000: ("net", "/" + "a/" * 100_000, "net/", "block"),
    }
    result_df = apply_url_rules(
        create_text_df(spark, list(cases), "url"), ALLOWED_URLS, BLOCKED_URLS
    )
    assert [tuple(row)[2:] for row in sorted(result_df.collect())] == list(
        cases.values()
    )


def test_block_overrides_equal_allow_rule_and_can_be_the_default(spark):
    pages_df = create_text_df(spark, ["x://a.org/", "x://b.org/", "x://c.org/"], "url")
    result_df = apply_url_rules(
        pages_df, ["A.org/", "b.org"], ["a.org/"], default="block"
    )
    assert collect_by_id(result_df, "verdict") == ["block", "allow", "block"]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.tuples(HOSTS, PATHS), max_size=30), HOSTS, PATHS)
def test_trie_lookup_matches_linear_scan(rules, host, path):
    matching_rules = [
        (h, p) for h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    longest_rule = max(
        matching_rules,
        key=lambda rule: (len("".join(rule)), len(rule[0])),
        default=None,
    )
    trie = RuleTrie.of([], map("".join, rules))
    assert trie.longest_match(host, path) == (
        longest_rule and ("".join(longest_rule), "block")
    )


@pytest.mark.parametrize("rule", ["", "/path", "https://example.org/"])
def test_rejects_rule_without_leading_host(rule):
    with pytest.raises(ValueError, match="starts with a host"):
        RuleTrie.of([rule], [])
