"""URL rules and quality rule counts against plain Python. All addresses and texts are made up."""

from __future__ import annotations

import itertools
import random
import re

from fleetpulse.llm import quality, url_rules

RULES = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/1", "allow"), ("bbb.a.org", "/", "block"), ("a.org", "/x/12345", "allow"), ("com", "/de", "block")]


def judged(url: str | None) -> tuple[str, str, str | None, str | None]:
    if url is None or "://" not in url:
        return "", "", None, None
    host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", url.split("://", 1)[1], re.S).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [r for r in RULES if ("." + host).endswith("." + r[0]) and path.startswith(r[1])]
    best = max(fitting, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best and best[2]


def test_longest_fitting_rule_decides(spark):
    hosts = ["org", "a.org", "A.Org", "bbb.a.org", "c.bbb.a.org", "ba.org", "x.com", "com", "net", ""]
    paths = ["", "/", "/x", "/x/", "/x/1", "/x/12?q", "/x/123456", "/de#/x/", "?/x/", "//x/"]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)] + [None, "", "a.org/x/", "http:/a.org", "h://a.org/x/" + "1" * 9000]
    pages = spark.createDataFrame([*enumerate(urls), (0, urls[0])], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = url_rules.judge_urls(pages, rules).collect()
    assert len(found) == len(urls) + 1
    for row in found:
        host, path, rule, verdict = judged(urls[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, rule), urls[row.page_id]
        assert verdict is None or row.verdict == verdict


def counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_rule_counts_equal_plain_python(spark):
    draw = random.Random(3)
    texts = [None, "", " \n\n", "a", "a a a", "a a a a", "x\u00a0y 😀 é|é\n\nx\u00a0y\nx\u00a0y", "# b\r\n# b\r\n# b"]
    texts += ["".join(draw.choice(["a ", "b ", "c\n", "d\t", "&", "  "]) for _ in range(draw.randrange(90))) for _ in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (3, "a")], "doc_id long, text string")
    found = quality.with_rule_counts(docs).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        expected = counts(texts[row.doc_id])
        assert tuple(row[name] for name in quality.RULE_COUNTS) == expected, texts[row.doc_id]
        assert row.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
