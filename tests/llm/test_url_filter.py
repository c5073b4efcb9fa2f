"""Test URL filtering against a brute-force reference. All URLs are synthetic."""

import random
import re

import pytest

from tests.llm.support import collect_by_id, with_conflicting_columns, read_table_rows
from tests.support import collect_column, table
from tickwright.llm.queries import URL_RULES, url_verdicts
from tickwright.llm.url_filter import RULE_SCHEMA, filter_urls

PAGES_SCHEMA = "page_id bigint, url string"


def reference_url_decision(url, rules):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(h + p), verdict == "block", len(h), h + p, verdict)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return [host, path, *max(matching_rules, default=(None, "allow"))[-2:]]


def verdicts(df):
    columns = ("host", "path", "rule", "verdict")
    return {
        page_id: [row[name] for name in columns]
        for page_id, row in collect_by_id(df, "page_id").items()
    }


def test_stored_page_verdicts_match_reference(spark, data_dir):
    rules = [tuple(rule.values()) for rule in URL_RULES]
    expected = {
        p["page_id"]: reference_url_decision(p["url"], rules)
        for p in read_table_rows(data_dir, "pages")
    }
    assert verdicts(url_verdicts(spark, data_dir)) == expected


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_handles_hash_prefix_collisions_ties_and_edge_case_urls(spark, prefix_bytes):
    rng = random.Random(14)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(600)
    ]
    urls = ["http://" + "".join(generate_host_and_path()) for _ in range(400)]
    urls += [
        None,
        "",
        "a/x",
        "://",
        "x://A.B/X?/x",
        "x://É/x",
        "x://a#/x",
        "x://a./x",
        "x://a:80/",
    ]
    urls += [
        "go?to=x://b/y://a/x",
        "x://a/x\ny",
        "x://" + "a." * 20_000 + "b/" + "x" * 100_000,
    ]
    pages = with_conflicting_columns(table(spark, PAGES_SCHEMA, enumerate(urls)))
    result_df = filter_urls(
        pages, table(spark, RULE_SCHEMA, rules), prefix_bytes=prefix_bytes
    )
    assert verdicts(result_df) == {
        n: reference_url_decision(url, rules) for n, url in enumerate(urls)
    }


def test_handles_edge_case_rules_duplicate_pages_and_empty_tables(spark):
    pages = table(spark, PAGES_SCHEMA, [(None, "x://a"), (1, "x://b/"), (1, "x://b/")])
    edge_case_rules = [
        ("A", None, "allow"),
        (None, "/", "allow"),
        ("b", "/", None),
        ("b", "/", "maybe"),
    ]
    rules = table(spark, RULE_SCHEMA, edge_case_rules)
    assert collect_column(filter_urls(pages, rules, "block"), "verdict", "host") == [
        "allow",
        "block",
    ]
    assert collect_column(filter_urls(pages, rules.limit(0)), "rule") == [None, None]
    assert filter_urls(pages.limit(0), rules).count() == 0
