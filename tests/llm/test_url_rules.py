"""URL rules against trying every rule on every URL. All addresses are made up."""

from __future__ import annotations

import random

import pytest

import docpairs.llm.url_rules as url_rules
from docpairs.llm.url_rules import match_urls


def _parts(url):
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    path = rest[end:]
    host = ''.join(c.lower() if c.isascii() else c for c in rest[:end])
    return host, path[: min((path.find(c) for c in "?#" if c in path), default=len(path))]


def _best(url, rules):
    host, path = _parts(url)
    fits = [
        (len(h + p), len(h), p, v)
        for v, h, p in rules
        if host and (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fits, default=None)
    if best is None:
        return host, path, None, "allow"
    return host, path, next(h + p for v, h, p in rules if (len(h + p), len(h), p, v) == best and (host == h or host.endswith("." + h))), best[3]


@pytest.mark.parametrize("range_rows, max_sample", [(100_000, 200_000), (60, 200_000), (60, 70)])
def test_equals_trying_all_rules(spark, monkeypatch, range_rows, max_sample):
    monkeypatch.setattr(url_rules, "RANGE_ROWS", range_rows)
    monkeypatch.setattr(url_rules, "MAX_SAMPLE", max_sample)
    rng = random.Random(3)
    labels = ["org", "com", "example", "a", "b", "ab", "x-y", "é"]
    host = lambda: ".".join(rng.choices(labels, k=rng.randint(1, 4)))
    path = lambda: "/" + "/".join(rng.choices(["en", "de", "1", "12"], k=rng.randint(0, 3)))
    rules = sorted({(h, p): (rng.choice(["allow", "block"]), h, p) for h, p in ((host(), path()) for _ in range(60))}.values())
    urls = [f"http{rng.choice(['', 's'])}://{host().upper() if rng.random() < 0.1 else host()}{path()}{rng.choice(['', '?q=/de', '#x'])}" for _ in range(700)]
    urls += [None, "", "no scheme/en", "http://", "x://org", "http://a.org?x", "http://com./en", "http://.org/en", "a://b://org/"] + ["http://org/en/1"] * 300
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    table = spark.createDataFrame([*rules, (None, "org", "/"), ("block", "", "/"), ("block", None, "/")], "verdict string, host string, path string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in match_urls(pages, table).collect()}
    assert len(got) == len(urls)
    for i, u in enumerate(urls):
        assert got[i] == _best(u, rules), u
    assert match_urls(pages, table.where("false")).where("rule is null and verdict = 'allow'").count() == len(urls)
    assert match_urls(pages.where("false"), table).count() == 0
