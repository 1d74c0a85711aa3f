import re
from itertools import product

import pyarrow as pa
import pytest

from newstide.llm import url_filter
from newstide.llm.url_filter import build_url_filter
from tests.comparison import assert_rows_equal, get_query_plan
from tests.frames import create_df

# All hostnames are fictitious.
RULES = [
    ("test", "/", "block"),
    ("shop.test", "/en/", "allow"),
    ("a.shop.test", "/e", "block"),
    ("test", "/en/private/", "block"),
    ("ads.example", "", "block"),
    ("büro.example", "/é", "allow"),
    *((f"site{n}.example", "/", ("allow", "block")[n % 2]) for n in range(200)),
]
HOSTS = [
    "test",
    "Shop.TEST",
    "a.shop.test",
    "workshop.test",
    "x.y.ads.example",
    "bÜro.example",
    "büro.example",
]
PATHS = ["", "/", "/en/", "/EN/", "/en/private/1", "/é?x", "#/en/"]
URLS = [
    *(f"https://{host}{path}" for host, path in product(HOSTS, PATHS)),
    *(f"http://www.site{n}.example/{n}" for n in range(0, 400, 7)),
    *(
        None,
        "",
        "shop.test/en/",
        "://",
        "a?b://shop.test/en/://c",
        "http://shop.test:80/",
        "http://a\n.test/\n",
    ),
    *["http://" + "deep." * 5000 + "test/" + "x" * 50_000] * 2,
]


def create_rules_df(spark, rows):
    return create_df(spark, "host string, path string, verdict string", rows)


def apply_url_filter(spark, rules, urls, **options):
    pages_df = create_df(
        spark, "url string, host string", [(url, "clashes") for url in urls]
    )
    return build_url_filter(create_rules_df(spark, rules)).judge(pages_df, **options)


def plain_verdict(url):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        rule
        for rule in RULES
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    longest_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0])),
        default=None,
    )
    return (
        url,
        host,
        path,
        longest_rule and longest_rule[0] + longest_rule[1],
        longest_rule[2] if longest_rule else "allow",
    )


@pytest.mark.parametrize("colliding", [False, True])
def test_verdicts_match_brute_force(spark, monkeypatch, colliding):
    def compute_colliding_hashes(rules: pa.Array) -> pa.Array:
        return pa.array([len(rule) % 3 for rule in rules.to_pylist()], pa.int64())

    monkeypatch.setattr(url_filter, "SEGMENT_BYTES", 2000)
    if colliding:
        monkeypatch.setattr(url_filter, "_digests", compute_colliding_hashes)
    verdicts_df = apply_url_filter(spark, RULES, URLS)
    assert "Exchange" not in get_query_plan(verdicts_df)
    assert_rows_equal(verdicts_df, map(plain_verdict, URLS))


def test_normalises_rules_and_ignores_invalid_ones(spark):
    rules = [
        ("A.test", None, "allow"),
        ("a.test", "", "block"),
        ("b.test", "x", "block"),
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("c.test", "/", None),
        ("c.test", "/", "maybe"),
    ]
    verdicts_df = apply_url_filter(
        spark,
        rules + invalid_rules,
        ["x://a.test", "x://b.test/xy", "x://c.test/", None],
    )
    expected = [
        ("a.test", "block"),
        ("b.test/x", "block"),
        (None, "allow"),
        (None, "allow"),
    ]
    assert_rows_equal(verdicts_df.select("rule", "verdict"), expected)


def test_empty_tables(spark):
    assert_rows_equal(
        apply_url_filter(spark, [], ["x://a/b"], default="block"),
        [("x://a/b", "a", "/b", None, "block")],
    )
    assert apply_url_filter(spark, RULES, []).count() == 0


def test_rejects_index_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_INDEX_BYTES", 100)
    with pytest.raises(ValueError, match="at most 100"):
        build_url_filter(create_rules_df(spark, RULES))
