import random
import re

from meterflow.llm import url_filter

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def urls(seed: int, n: int) -> list[tuple[str, bool]]:
    """Made-up URLs: unwanted ones are long, full of digits and parameters."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeiou") for _ in range(rng.randint(3, 8)))
    good = [(f"https://{word()}.example.com/{word()}/{word()}", False) for _ in range(n)]
    bad = [(f"http://{word()}-{word()}{rng.randrange(99)}.example.com/{rng.randrange(10**9)}?a={rng.randrange(10**6)}&b={word()}", True) for _ in range(n // 4)]
    return good + bad


def test_held_out_urls_are_judged_right(spark):
    labelled = spark.createDataFrame(urls(1, 400) + [(None, None)], "url string, blocked boolean")
    held_out = urls(2, 200)
    judged, name = url_filter.judge(spark.createDataFrame(held_out, "url string, judged boolean"), labelled, {})
    assert judged.columns == ["url", "judged", name]
    right = [(r[name].verdict == "block") == r.judged for r in judged.collect()]
    assert len(right) == len(held_out) and sum(right) >= 0.95 * len(right)


def test_longest_rule_wins_and_odd_urls_get_a_verdict(spark):
    odd = [None, "", "no scheme/net/", "http://net", "HTTP://A.Example.NET/en/x?y", "http://example.net/EN/", "https://notexample.com/de/", "x://b.example.com/de/?a", "http://w.org/fr/#/", "http://fakenet/", "a://b://c.net/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(odd)], "page_id long, url string")
    judged, name = url_filter.judge(pages, spark.createDataFrame([], "url string, blocked boolean"), RULES)
    for r in judged.collect():
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r.url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [x for x in RULES if (host == x.split("/")[0] or host.endswith("." + x.split("/")[0])) and path.startswith(x[x.index("/") :])]
        rule = max(fits, key=len, default=None)
        assert (r[name].host, r[name].path, r[name].rule, r[name].verdict) == (host, path, rule, RULES.get(rule, "allow")), r.url
    assert url_filter.judge(pages.limit(0), pages.selectExpr("url", "true as blocked"), RULES)[0].count() == 0


def test_rare_suffixes_keep_their_own_rate(spark):
    """Made-up URLs that differ in nothing but their suffix; each of 300 suffixes is all blocked or all allowed."""
    suffixes = [a + b for a in "abcdefghijklmnopqrst" for b in "abcdefghijklmno"]
    rows = [(f"http://site.{suffix}/{chr(97 + i)}", n % 2 == 1) for n, suffix in enumerate(suffixes) for i in range(20)]
    labelled = spark.createDataFrame(rows, "url string, blocked boolean")
    pages = spark.createDataFrame([(f"http://site.{suffix}/z", n % 2 == 1) for n, suffix in enumerate(suffixes)], "url string, bad boolean")
    judged, name = url_filter.judge(pages, labelled, {})
    found = judged.collect()
    assert len(found) == 300 and all((r[name].verdict == "block") == r.bad for r in found)
