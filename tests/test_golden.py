"""Small hand-built inputs with hand-derived results for each rule."""

import datetime as dt
import json

import pytest

from tickwise.functions.schemas import ASSETS, MESSAGE_SCHEMA, POLL_LOG_SCHEMA
from tickwise.operators import boards, decode, history, panels, pricing
from tickwise.operators.windows import window_aggregate

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def _board_rows(spark, rows):
    """Asset board rows from (symbol, price) pairs; other fields fixed."""
    data = [(f"a{i}", i + 1, sym, f"Name {i}", 1.0, 2.0, 3.0, price, 0.5, 4.0) for i, (sym, price) in enumerate(rows)]
    schema = ("id string, rank smallint, symbol string, name string, supply double, marketCapUsd double, "
              "volumeUsd24Hr double, priceUsd double, changePercent24Hr double, vwap24Hr double")
    return spark.createDataFrame(data, schema)


def test_price_tiers(spark):
    rows = [("WBTC", 30000.0), ("BTCB", 30000.0), ("X1", 49.99), ("X2", 100.0), ("X3", None),
            ("X4", float("nan")), ("X5", 50.0), ("X6", 99.5), (None, 60.0), ("X7", 125.0),
            ("X8", 1000.0), ("X9", 10000.0), ("Y1", 20000.0), ("Y2", 30000.0), ("Y3", 40000.0),
            ("Y4", 50000.0), ("Y5", 50400.0), (" wbtc ", 60.0)]
    out = {r["id"]: r for r in pricing.screen_and_rescale(_board_rows(spark, rows)).collect()}
    kept = {r["symbol"]: (r["priceUsd"], r["divisor"]) for r in out.values()}
    assert kept == {
        "X5": (50.0, 1), "X6": (99.5, 1), None: (60.0, 1), "(X7) * 10": (12.5, 10),
        "(X8) * 10": (100.0, 10), "(X9) * 100": (100.0, 100), "(Y1) * 200": (100.0, 200),
        "(Y2) * 300": (100.0, 300), "(Y3) * 400": (100.0, 400), "(Y4) * 500": (100.0, 500),
        "(Y5) * 600": (84.0, 600), " wbtc ": (60.0, 1),
    }
    # vwap stays in dollars
    assert all(r["vwap24Hr"] == 4.0 for r in out.values())


def test_price_boundary_can_be_kept(spark):
    out = pricing.screen_and_rescale(_board_rows(spark, [("X", 100.0)]), keep_boundary=True).collect()
    assert [(r["symbol"], r["priceUsd"], r["divisor"]) for r in out] == [("X", 100.0, 1)]


def _store(spark, rows):
    schema = ASSETS.store_schema
    data = []
    for i, (end, key, price) in enumerate(rows):
        doc_id = f"{1_700_000_000 + end:08x}{i:016x}"
        t = T0 + dt.timedelta(seconds=end)
        data.append((doc_id, key, 1, key.upper(), key, 1.0, 1.0, 1.0, price, 0.0, 1.0, 0,
                     t - dt.timedelta(seconds=10), t))
    return spark.createDataFrame(data, schema)


def test_board_pick_oldest_and_newest(spark):
    store = _store(spark, [(5, "a", 1.0), (5, "c", 9.0), (10, "a", 2.0), (10, "b", 7.0), (15, "a", 3.0), (15, "b", 8.0)])

    def prices(df):
        return {r["id"]: r["priceUsd"] for r in df.collect()}

    assert prices(boards.board(store, ASSETS, 4, "oldest")) == {"a": 2.0, "b": 7.0}
    assert prices(boards.board(store, ASSETS, 4, "newest")) == {"a": 3.0, "b": 8.0}
    assert prices(boards.board(store, ASSETS, None, "newest")) == {"a": 3.0, "b": 8.0, "c": 9.0}


def _history(spark, rows):
    """History rows from (refresh, id, symbol, divisor) tuples."""
    data = [(ref, T0 + dt.timedelta(seconds=10 * ref), key, 1, sym, key.upper(), 1.0, 1.0, 1.0, 60.0, 0.0, 1.0, div)
            for ref, key, sym, div in rows]
    schema = ("refresh_id bigint, snapshot_ts timestamp, id string, rank smallint, symbol string, name string, "
              "supply double, marketCapUsd double, volumeUsd24Hr double, priceUsd double, "
              "changePercent24Hr double, vwap24Hr double, divisor int")
    return spark.createDataFrame(data, schema)


@pytest.mark.parametrize("rows,positional,snapshot", [
    ([(1, "a", "A", 1), (1, "b", "B", 1)], [], [(1, "a"), (1, "b")]),
    ([(1, "a", "A", 1), (1, "b", "B", 1), (2, "a", "A", 1), (2, "b", "B", 1)], [(2, "b"), (2, "a")],
     [(2, "a"), (2, "b")]),
    ([(1, "a", "A", 1), (1, "b", "B", 1), (2, "a", "A", 1), (2, "b", "(B) * 10", 10)],
     [(2, "b"), (2, "a"), (1, "b")], [(2, "a"), (2, "b")]),
])
def test_latest_slice_modes(spark, rows, positional, snapshot):
    hist = _history(spark, rows)
    got = history.latest_slice(hist).orderBy("pos").collect()
    assert [(r["refresh_id"], r["id"]) for r in got] == positional
    assert [r["pos"] for r in got] == list(range(1, len(positional) + 1))
    snap = history.latest_snapshot(hist).collect()
    assert sorted((r["refresh_id"], r["id"]) for r in snap) == snapshot


def test_label_count_counts_null_once(spark):
    hist = _history(spark, [(1, "a", "A", 1), (1, "b", None, 1), (2, "a", None, 1)])
    assert history.label_count(hist).first()["labels"] == 2
    assert history.label_count(hist.limit(0)).first()["labels"] == 0


def test_exchange_panels(spark):
    schema = "exchangeId string, name string, percentTotalVolume double, rank smallint, tradingPairs smallint, volumeUsd double"
    board = spark.createDataFrame([("xp", "p", 3.0, 1, 5, 10.0), ("xq", "q", 0.99, 20, 6, 11.0),
                                   ("xr", "r", 1.0, 21, 7, 12.0), ("xs", "s", None, None, None, None)], schema)
    filled = panels.fill_board(board)
    share = {r["name"]: r["share_pct"] for r in panels.exchange_market_share(filled).collect()}
    assert share == pytest.approx({"p": 75.0, "r": 25.0})
    assert sorted(r["name"] for r in panels.exchange_volume(filled).collect()) == ["p", "q", "s"]
    assert sorted(r["name"] for r in panels.exchange_trading_pairs(filled).collect()) == ["p", "q", "s"]
    s = [r for r in filled.collect() if r["exchangeId"] == "xs"][0]
    assert (s["rank"], s["tradingPairs"], s["percentTotalVolume"], s["volumeUsd"]) == (0, 0, 0.0, 0.0)


def _messages(spark, payloads):
    rows = [("market.assets", 0, i, T0 + dt.timedelta(seconds=i), 0, None, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decode_golden(spark):
    # Payloads made up for the test; some are deliberately broken.
    payloads = [
        b'{"id": "a", "rank": "1", "priceUsd": 2.5}',
        b'{"id": "b", "rank": 40000, "priceUsd": NaN, "changePercent1Hr": 3}',
        b'{bad',
        b'',
        b'{"id": "c", "rank": 7, "priceUsd": 1, "symbol": " AuR "}',
    ]
    got = {r["offset"]: r for r in decode.decode_messages(_messages(spark, payloads), ASSETS).collect()}
    assert (got[0]["id"], got[0]["rank"], got[0]["priceUsd"]) == ("a", None, 2.5)
    assert got[1]["id"] == "b" and got[1]["rank"] is None and got[1]["priceUsd"] != got[1]["priceUsd"]
    for off in (2, 3):
        assert all(got[off][f.name] is None for f in ASSETS.record.fields)
    assert (got[4]["rank"], got[4]["priceUsd"], got[4]["symbol"]) == (7, 1.0, " AuR ")


def test_quarantine_reasons(spark):
    # Payloads made up for the test; most are deliberately broken.
    payloads = [b'', b'{"id": "a", "ra', b'[1, 2]', b'{"rank": 1}', b'{"id": null}', b'{"id": 5}',
                b'{"id": "ok", "priceUsd": NaN}']
    got = {r["offset"]: r["reason"] for r in decode.classify_messages(_messages(spark, payloads), ASSETS).collect()}
    assert got == {0: "empty", 1: "malformed", 2: "malformed", 3: "no_key", 4: "no_key", 5: "no_key", 6: None}


def _poll_rows(spark, rows):
    """Response-log rows made up for the test (the URL is a reserved example name)."""
    return spark.createDataFrame(
        [(pid, feed, "https://api.example.invalid/" + feed, T0, T0 + dt.timedelta(seconds=1), status, body)
         for pid, feed, status, body in rows], POLL_LOG_SCHEMA)


def test_window_first_values_follow_time_then_position(spark):
    payloads = [json.dumps({"id": "k", "rank": r, "priceUsd": p}).encode() for r, p in [(2, 10.0), (1, 20.0), (3, None)]]
    rows = [("market.assets", 0, 5, T0 + dt.timedelta(seconds=1), 0, None, payloads[0]),
            ("market.assets", 1, 3, T0 + dt.timedelta(seconds=1), 0, None, payloads[1]),
            ("market.assets", 0, 9, T0 + dt.timedelta(seconds=0), 0, None, payloads[2])]
    msgs = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = {r["window_start"]: r for r in window_aggregate(decode.decode_messages(msgs, ASSETS), ASSETS).collect()}
    w = got[T0]
    assert w["rank"] == 3 and w["priceUsd"] == 15.0
    assert sum(1 for _ in got) == 2


def test_newest_rows_bound_the_scan_by_id(spark, small_dir):
    from tickwise.sources import tables
    store = tables.asset_store(spark, small_dir)
    every = sorted((r["_id"] for r in store.select("_id").collect()), reverse=True)
    bounded = boards.newest_rows(store, 30)
    assert [r["_id"] for r in bounded.collect()] == every[:30]
    assert "PushedFilters: [IsNotNull(_id), GreaterThanOrEqual(_id," in bounded._jdf.queryExecution().executedPlan().toString()
    assert boards.newest_rows(store, len(every) + 5).count() == len(every)


def test_replay_across_days_matches_brute_force(spark):
    import random

    rng = random.Random(11)
    base = 1_772_400_000
    secs = sorted({base + rng.choice([0, 1, 2]) * 86_400 + rng.randint(0, 86_399) for _ in range(60)})
    secs += [base + 3 * 86_400 + 5] * 4          # four rows in one second
    rows, i = [], 0
    for s in secs:
        i += 1
        key = rng.choice(["a", "b", "c", None])
        rows.append((f"{s:08x}{i:016x}", key, rng.randint(1, 5), "S", "N", 1.0, 1.0, 1.0, float(i), 0.0, 1.0, 0,
                     None, None))
    store = spark.createDataFrame(rows, ASSETS.store_schema)
    ref_secs = [base - 100, base + 10, base + 86_400 * 1 + 3, base + 86_400 * 2 + 50_000,
                base + 86_400 * 3 + 5, base + 86_400 * 5, base + 86_400 * 2 + 86_399]
    refreshes = spark.createDataFrame(
        [(k, "s", k, dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t, microseconds=500)) for k, t in enumerate(ref_secs)],
        "refresh_id bigint, session_id string, n_intervals int, refreshed_at timestamp")
    n = 3
    got = {(r["refresh_id"], r["id"]): r["priceUsd"]
           for r in history.board_replay(store, refreshes, ASSETS, n).collect()}
    want = {}
    for k, t in enumerate(ref_secs):
        visible = sorted((r for r in rows if int(r[0][:8], 16) <= t), key=lambda r: r[0], reverse=True)[:n]
        for r in sorted(visible, key=lambda r: r[0], reverse=True):
            want[(k, r[1])] = r[8]
    assert got == want


def test_without_window_drops_only_the_bounds(spark, small_dir):
    from tickwise.operators.windows import without_window
    from tickwise.plans import topics
    w = topics.asset_windows(spark, small_dir)
    assert without_window(w).columns == [c for c in w.columns if c not in ("window_start", "window_end")]


def test_decode_checks_json_types_the_reader_would_let_through(spark):
    # Payloads made up for the test: a number in a text field, a quoted NaN,
    # trailing text after the object, and a genuine text that starts with a digit.
    payloads = [
        b'{"id": 5, "symbol": "S", "priceUsd": 1.5}',
        b'{"id": "q", "priceUsd": "NaN", "vwap24Hr": NaN}',
        b'{"id": "t", "priceUsd": 2.0} trailing',
        b'{"id": "1inch", "name": {"x": 1}, "symbol": true, "priceUsd": 3.0}\n',
    ]
    got = {r["offset"]: r for r in decode.decode_messages(_messages(spark, payloads), ASSETS).collect()}
    assert (got[0]["id"], got[0]["symbol"], got[0]["priceUsd"]) == (None, "S", 1.5)
    assert got[1]["priceUsd"] is None and got[1]["vwap24Hr"] != got[1]["vwap24Hr"]
    assert all(got[2][f.name] is None for f in ASSETS.record.fields)
    assert (got[3]["id"], got[3]["name"], got[3]["symbol"], got[3]["priceUsd"]) == ("1inch", None, None, 3.0)
    reasons = {r["offset"]: r["reason"] for r in decode.classify_messages(_messages(spark, payloads), ASSETS).collect()}
    assert reasons == {0: "no_key", 1: None, 2: "malformed", 3: None}
