"""Revisit records against a plain search through all earlier captures. All captures are made up."""

import datetime as dt
import random

from pyspark.sql import functions as F

from matchday.llm.revisits import canonical_url, resolve_revisits

START = dt.datetime(2024, 1, 1)
SCHEMA = "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, digest string, body string, page int"


def test_canonical_urls(spark):
    urls = ["http://WWW.Example.com:80/A/?b=2&a=1#top", "https://example.com/A?a=1&b=2", "example.com", "http://example.com/", None, ""]
    rows = spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).collect()
    assert [r[0] for r in rows] == ["example.com/A?a=1&b=2"] * 2 + ["example.com"] * 2 + [None, ""]


def test_revisits_take_the_latest_earlier_response(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        kind = rng.choice(["response", "revisit"])
        tag = rng.choice(["v1", "v2"])
        headers = {"ETag": tag, "Date": str(i), "Server": kind}
        at = START + dt.timedelta(hours=rng.randrange(200))
        rows.append((i, f"http://example.com/{rng.randrange(9)}", at, kind, headers, None, f"body {i}" if kind == "response" else None, 0))
    rows += [(900, None, START, "revisit", None, None, None, 0), (901, "x.org", None, "revisit", None, None, None, 0), (902, "y.org", START, "revisit", {}, None, None, 0)]
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {r[0] for r in rows if r[3] == "revisit"}
    for i, url, at, kind, headers, *_ in rows:
        if kind != "revisit":
            continue
        earlier = [r for r in rows if r[3] == "response" and url and at and r[1] == url and r[2] <= at]
        best = max(earlier, key=lambda r: (r[2], r[0]), default=None)
        if best is None:
            assert (got[i].outcome, got[i].response_id, got[i].body) == ("missing", None, None)
        elif best[4]["ETag"] != headers["ETag"]:
            assert (got[i].outcome, got[i].response_id, got[i].body) == ("changed", best[0], None)
        else:
            assert (got[i].outcome, got[i].response_id, got[i].body) == ("resolved", best[0], best[6])
            assert got[i].headers == {"etag": headers["ETag"], "date": str(i), "server": "response"}


def test_repeated_rows_and_empty_tables(spark):
    row = (1, "a.org", START, "revisit", {"A": "1", "a": "2"}, None, None, 0)
    captures = spark.createDataFrame([row, row], SCHEMA)
    assert resolve_revisits(captures).count() == 2
    assert resolve_revisits(captures.limit(0)).count() == 0


def test_a_response_stored_twice_and_a_weak_validator(spark):
    full = (1, "a.org", START, "response", {"ETag": '"v1"'}, None, "page", 0)
    revisit = (2, "a.org", START + dt.timedelta(1), "revisit", {"ETag": 'W/"v1"'}, None, None, 0)
    (row,) = resolve_revisits(spark.createDataFrame([full, full, revisit], SCHEMA)).collect()
    assert (row.outcome, row.response_id, row.body) == ("resolved", 1, "page")
