"""URL parts and rules against plain Python; template verdicts on made-up sites."""

import re

from callgrid.llm.url_filter import RULES, judge_urls

URLS = [None, "", "no scheme", "HTTP://A.Example.ORG/ES/x?y#z", "https://example.org/es/x", "http://www.example.org/en/12#t", "http://org", "http://a.com/fr/1",
        "http://a.com?u=http://b.org/fr/", "x://É.com/de/1", "http://notcom/de/", "http://b.com/de//", "http://a.net/" + "s/" * 3000, "http://a\nb.com/fr/\n2"]


def plain(url):
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits, key=len, default=None)


def test_parts_and_rules(spark):
    rows = [(i, u, "x") for i, u in enumerate(URLS)] + [(3, URLS[3], "x"), (None, URLS[4], "x")]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()
    assert len(got) == len(rows)
    for r in got:
        url = URLS[r.page_id if r.page_id is not None else 4]
        assert (r.host, r.path, r.rule) == plain(url)
        assert r.verdict == (RULES[r.rule] if r.rule else r.verdict) and r.verdict in ("allow", "block")


def test_templates_follow_their_labels(spark):
    urls = [f"http://s.io/news/{i}" for i in range(40)] + [f"http://s.io/promo/{i}" for i in range(40)] + [f"http://s.io/promo/win/{i}" for i in range(9)]
    urls += [f"http://s.io/tag/name{chr(97 + i)}" for i in range(26)]
    rules = {f"s.io/news/{i}": "allow" for i in range(1, 10)} | {f"s.io/promo/{i}": "block" for i in range(1, 10)}
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), {k: v for k, v in rules.items()}).collect()
    by = {r.path: r for r in rows}
    assert by["/news/0"].template == "/news/*" and by["/news/0"].verdict == "allow"
    assert by["/promo/0"].template == "/promo/*" and by["/promo/0"].verdict == "block"


def test_clean_pages_stay_beside_blocked_ones(spark):
    urls = [f"http://a.io/{part}/{i}" for part in ("de", "en", "es") for i in range(60)] + ["http://a.io/fr/1"]
    urls += [f"http://b.io/page/{i}" for i in range(200)] + [f"http://b.io/page/{i}-poker" for i in range(5)] + ["http://poker.io/1"]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), {"a.io/de/": "block"}).collect()
    assert {r.path for r in rows if r.host == "a.io" and r.verdict == "block"} == {f"/de/{i}" for i in range(60)}
    assert {r.verdict for r in rows if r.host == "b.io"} == {"allow"}
    assert {r.verdict for r in rows if r.host == "poker.io"} == {"block"}


def test_small_sections_stand_out_by_size_or_marks(spark):
    names = [chr(97 + i) + chr(97 + j) for i in range(20) for j in range(20)]
    urls = [f"http://a.io/{name}/{i}" for name in names for i in range(5)] + [f"http://a.io/win/{i}-poker" for i in range(60)] + [f"http://a.io/win/{i}" for i in range(20)]
    urls += [f"http://a.io/large/{i}" for i in range(50)]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), {}).collect()
    assert {r.template for r in rows} == {"/*/*", "/win/*", "/large/*"}
    assert {r.template for r in rows if r.verdict == "block"} == {"/win/*"}


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
