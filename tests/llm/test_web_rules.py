import random
import re

from parcelframe.llm import web_rules


def by_hand(url, rules):
    found = re.match(r"(?s)(.*?)://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[2]), found[3]) if found else ("", "")
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


def check(spark, urls, rules):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = web_rules.judge_addresses(pages, table, ["page_id", "host"]).collect()
    assert {r.document.page_id: tuple(r.found) for r in got} == {i: by_hand(u, rules) for i, u in enumerate(urls)}
    assert len(got) == len(urls)


def test_longest_rule_equals_a_search_by_hand(spark):
    rng = random.Random(0)
    hosts = ["a.com", "b.a.com", "com", "COM", "x.net", "ba.com", "", ".com", "a..com", "é.net"]
    paths = ["", "/", "/a", "/a/", "/a/b", "/ab", "/a/\U0010ffff", "/A/", "//", "/é/b"]
    urls = [f"{rng.choice(['http', 'é', ''])}://{rng.choice(hosts)}{rng.choice(paths)}{rng.choice(['', '?q=/a', '#x://y'])}"
            for _ in range(400)] + [None, "", "a.com/a", "http:/a.com", "x?://a.com/a/", "a\nb://a.com/a/b\nc"]
    rules = [(h, p, rng.choice(["allow", "block"])) for h in ("com", "a.com", "b.a.com", "net") for p in
             ("", "/", "/a", "/a/", "/a/b") if rng.random() < 0.7]
    check(spark, urls, rules)
    check(spark, urls, list(web_rules.CRAWL_RULES))
    check(spark, urls, [])
    check(spark, [], rules)
