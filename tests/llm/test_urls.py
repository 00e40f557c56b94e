import re

from batterbox.llm.urls import RULES, judge_urls

URLS = [
    "https://a.example.net/en/1?x=/de/", "https://EXAMPLE.net/en", "http://net/", "http://b.org/fr/9", "http://org/fr", "http://c.example.com/de/",
    "http://notexample.com/de/1", "http://x.example.com", "no address", None, "", "http://h.net?q=http://i.org/fr/", "x://y://z.net/", "http://.net//en/",
    "http://example.net/en/#a", "http://É.Net/\n/", "http://b.org/fr/9",
]


def _judge(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), match[1]), match[2]) if match else ("", "")
    fits = [r for r in RULES if ("." + host).endswith("." + r[0]) and path.startswith(r[1])]
    rule = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, rule and rule[0] + rule[1], rule[2] if rule else "allow"


def test_verdicts_equal_a_search_through_all_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)] + [(None, URLS[0], "x")], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = sorted(map(tuple, judge_urls(pages, rules).collect()), key=str)
    assert found == sorted([(i, *_judge(u)) for i, u in enumerate(URLS)] + [(None, *_judge(URLS[0]))], key=str)
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
