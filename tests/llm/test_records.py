"""Operators over web addresses, archive records and token counts, on small made-up rows."""

from __future__ import annotations

import base64
import datetime as dt
import tempfile

from tillsight.llm.revisits import resolve_revisits
from tillsight.llm.token_counts import commit_batch, count_tokens, signed_counts, totals
from tillsight.llm.url_filter import Rule, judge_urls


def test_url_rules_and_vocabulary(spark):
    # Made-up addresses.
    urls = {
        1: ("HTTP://WWW.Example.com/en/1?q#x", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        2: ("http://a.example.com/en/1", "a.example.com", "/en/1", "example.com/en/", "block"),
        3: ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        4: ("http://example.com", "example.com", "", None, "allow"),
        5: ("https://casino.org/", "casino.org", "/", None, "block"),
        6: ("https://free.org/alphabets", "free.org", "/alphabets", None, "allow"),
        7: ("https://free.org/bets", "free.org", "/bets", None, "block"),
        8: ("no address", "", "", None, "allow"),
        9: (None, "", "", None, "allow"),
        10: ("https://x.org/?q=PORN", "x.org", "/", None, "block"),
        11: ("https://x.org/a#free-bets", "x.org", "/a", None, "block"),
        12: ("casino.org/xxx", "", "", None, "block"),
        13: ("http://example.com/?q=porn", "example.com", "/", "com/", "allow"),
    }
    rules = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/")]
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in urls.items()], "page_id long, url string, host string")
    assert {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()} == {i: u[1:] for i, u in urls.items()}


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    # Made-up captures.
    rows = [
        (1, "response", "http://www.a.org/x/", day(1), {"etag": "1", "server": "s", "date": "1"}),
        (2, "response", "https://a.org/x#top", day(3), {"etag": "2", "server": "t", "date": "3"}),
        (3, "revisit", "https://a.org/x?utm_source=f", day(2), {"etag": "W/1", "server": "new", "date": "2"}),
        (4, "revisit", "https://a.org/x", day(4), {"etag": "1"}),
        (5, "revisit", "https://a.org/x", day(5), None),
        (6, "revisit", "https://a.org/x", day(1), {"etag": "1"}),
        (7, "revisit", None, day(5), {"etag": "1"}),
    ]
    records = spark.createDataFrame(rows, "record_id long, kind string, url string, captured_at timestamp, headers map<string,string>")
    for size in (1, 5_000):
        got = {r.record_id: (r.base_id, r.status, r.headers) for r in resolve_revisits(records, size).collect()}
        assert got == {
            3: (1, "resolved", {"etag": "W/1", "server": "s", "date": "2"}),
            4: (2, "changed", None),
            5: (2, "unchecked", {"etag": "2", "server": "t", "date": "3"}),
            6: (None, "missing", None),
            7: (None, "missing", None),
        }


def test_token_totals_follow_changes_and_ignore_repeated_batches(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{work}/bytes.tiktoken", "w") as file:  # every byte is a token
        file.writelines(f"{base64.b64encode(bytes([i])).decode()} {i}\n" for i in range(256))
    count = lambda rows: count_tokens(
        spark.createDataFrame(rows, "doc_id long, source string, lang string, text string"), f"{work}/bytes.tiktoken", "v1", piece=50
    )
    first = count([(1, "a", "en", "four"), (2, "a", "en", "word and " * 100), (3, None, None, None), (4, "b", "en", "gone")])
    commit_batch(signed_counts(None, first), work, 0)
    revised = count([(1, "a", "en", "longer")])
    for _ in range(2):
        commit_batch(signed_counts(first.where("doc_id in (1, 4)"), revised), work, 1)
    commit_batch(signed_counts(None, first), work, 1)  # other content under a number that is taken
    got = {(r.source, r.lang, r.version): (r.docs, r.tokens) for r in totals(spark, work).collect()}
    assert got == {("a", "en", "v1"): (2, 906), (None, None, "v1"): (1, 0)}
