"""Journey reports on small rows made up for these tests, against plain Python."""

from __future__ import annotations

import hashlib
import hmac
import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from sessionlens.functions.pages import page_of
from sessionlens.operators.journeys import funnel_reached, page_transitions
from sessionlens.operators.sequences import held, shorten
from sessionlens.operators.traffic import HOUR_MS, peak_open_sessions
from sessionlens.plans import base, journeys

MINUTE = 60_000


def test_page_of_a_url(spark):
    pages = {
        "http://Shop.example.com:80/Cart?x=/a#b": "/Cart", "https://h/a/b#?c": "/a/b", "http://h": "", "http://h?q=/a": "",
        "-": "", "": "", "/a/b": "", "//h/a": "", "x://[2001:db8::1]:80/ü?": "/ü", None: None,
    }
    rows = spark.createDataFrame([(u,) for u in pages], "url string").select("url", page_of(F.col("url"))).collect()
    assert {r[0]: r[1] for r in rows} == pages


def sessions(draw: random.Random) -> list[tuple[str, int, list[tuple[int, int, str]]]]:
    """Sessions of up to 40 hits over several minutes, on few pages, some at the same moment."""
    pages = ["/shop/product/1", "/shop/cart", "/shop/cart/x", "/shop/wallet", "/shop/carts", "/"]
    made, line = [], 0
    for visitor in range(150):
        start = draw.randrange(10 * HOUR_MS)
        hits = []
        for _ in range(draw.randint(1, 40 if visitor % 9 == 0 else 8)):
            line += 1
            hits.append((start + (draw.randrange(6 * MINUTE) // 20_000 * 20_000 if hits else 0), line, draw.choice(pages)))
        made.append((f"v{visitor}", start, sorted(hits)))
    return made


def labelled(spark, made):
    rows = [(v, start, ms, line, page) for v, start, hits in made for ms, line, page in hits]
    df = spark.createDataFrame(rows, "client_ip string, session_start_ms long, ts_ms long, line_id long, page string")
    return df.withColumn("ts", F.timestamp_millis("ts_ms")).repartition(5)


def test_funnel_joins_steps_across_minutes(spark):
    made = sessions(random.Random(4))
    want = {}
    for visitor, _, hits in made:
        step = [0 if p.startswith("/shop/product/") else 1 if p == "/shop/cart" or p.startswith("/shop/cart/") else 2 if p == "/shop/wallet" else None
                for _, _, p in hits]
        reached = 0
        for s in step:
            reached += s == reached
        if any(s is not None for s in step):
            want[visitor] = tuple(reached > k for k in range(3))
    got = {r["client_ip"]: (r["viewed"], r["reached_cart"], r["reached_wallet"]) for r in funnel_reached(labelled(spark, made)).collect()}
    assert got == want and {sum(v) for v in got.values()} == {0, 1, 2, 3}


def test_transitions_follow_each_session(spark):
    made = sessions(random.Random(8))
    steps, holders = Counter(), Counter()
    for _, _, hits in made:
        own = Counter((a[2], b[2]) for a, b in zip(hits, hits[1:]))
        steps.update(own)
        holders.update(own.keys())
    got = {(r["from_page"], r["to_page"]): (r["transitions"], r["sessions"]) for r in page_transitions(labelled(spark, made)).collect()}
    assert got == {k: (n, holders[k]) for k, n in steps.items()}


def test_peaks_of_quiet_hours_and_at_the_edges_of_hours(spark):
    timeout = 1000
    spans = [
        (100, 5 * HOUR_MS + 7),                        # open through hours without any change
        (HOUR_MS - 1000 - 1, HOUR_MS - 1000 - 1),      # gone just before the second hour begins
        (HOUR_MS - 1000, HOUR_MS - 1000),              # open at the second hour's first millisecond only
        (6 * HOUR_MS, 6 * HOUR_MS), (6 * HOUR_MS, 6 * HOUR_MS + 5), (6 * HOUR_MS + 6 + timeout, 6 * HOUR_MS + 9_000),
        (9 * HOUR_MS - 1, 9 * HOUR_MS - 1),
    ]
    got = {r["hour"]: (r["peak"], r["peak_ms"]) for r in peak_open_sessions(
        spark.createDataFrame(spans, "start_ms long, end_ms long"), timeout).select(
            (F.unix_millis("hour") / HOUR_MS).cast("int").alias("hour"), "peak", "peak_ms").collect()}
    want = {}
    for hour in range(11):
        moments = [hour * HOUR_MS, *[s for s, _ in spans if s // HOUR_MS == hour]]
        peak, less = max((sum(s <= ms <= e + timeout for s, e in spans), -ms) for ms in moments)
        if peak:
            want[hour] = (peak, -less)
    assert got == want and len(got) == 9


def sequences(path: list[int], longest: int) -> set[tuple[int, ...]]:
    return {tuple(path[k] for k in places) for n in range(1, longest + 1) for places in combinations(range(len(path)), n)}


def test_shortened_paths_hold_the_same_sequences():
    draw = random.Random(6)
    for _ in range(300):
        path = [draw.randrange(draw.choice([1, 2, 4])) for _ in range(draw.randint(0, 22))]
        longest = draw.randint(1, 4)
        short = shorten(path, longest)
        assert sequences(short, longest) == sequences(path, longest)
    assert len(shorten([1, 2, 3] * 100_000, 4)) <= 12


def test_held_candidates():
    following = {(): {1, 2}, (1,): {1, 3}, (2,): {1}}
    assert sorted(held([2, 1, 3, 1], following, 2)) == [[1, 1], [1, 3], [2, 1]]
    assert held([], following, 2) == []


def test_held_candidates_are_those_of_a_full_search():
    draw = random.Random(7)
    for _ in range(200):
        path, length = [draw.randrange(5) for _ in range(draw.randint(0, 9))], draw.randint(2, 4)
        wanted = {tuple(draw.randrange(5) for _ in range(length)) for _ in range(40)}
        following: dict[tuple[int, ...], set[int]] = {}
        for sequence in wanted:
            for k in range(length):
                following.setdefault(sequence[:k], set()).add(sequence[k])
        assert sorted(held(path, following, length)) == sorted(map(list, wanted & sequences(path, length)))


def test_pages_that_a_path_lacks_are_not_searched_for():
    class Path(list):
        def index(self, page, *within):
            assert page in self
            return super().index(page, *within)

    every = set(range(1000))
    assert sorted(held(Path([7, 3]), {(): every, **{(page,): every for page in every}}, 2)) == [[7, 3]]


def test_forecast_beats_the_previous_minute(spark, data_root):
    rows = journeys.forecast_requests_per_minute(spark, f"{data_root}/sf0.1").orderBy("minute").collect()
    assert len(rows) == 1440 and all(r["predicted"] >= 0 for r in rows)
    own = sum((r["predicted"] - r["actual"]) ** 2 for r in rows[1:])
    last = sum((a["actual"] - b["actual"]) ** 2 for a, b in zip(rows, rows[1:]))
    assert own <= 0.8 * last
    assert sum(r["actual"] for r in rows) == base.hits(spark, f"{data_root}/sf0.1").filter(F.col("ts") >= rows[0]["minute"]).count()


def test_pseudonymous_hits_keep_sessions_and_no_address(spark, data_root):
    folder = f"{data_root}/sf0.001"
    truth = {r["line_id"]: r for r in base.labelled(spark, folder).collect()}
    got = journeys.pseudonymous_hits(spark, folder, "made up for this test").collect()
    assert len(got) == len(truth)
    for r in got:
        hit = truth[r["line_id"]]
        visitor = hmac.new(b"made up for this test", hit["client_ip"].encode(), hashlib.sha256).hexdigest()
        assert (r["visitor"], r["session"]) == (visitor, f"{hit['session_start_ms']}.{visitor}")
        assert (r["ts_ms"], r["method"], r["sent_bytes"]) == (hit["ts_ms"], hit["method"], hit["sent_bytes"])
