"""Decoding, windowing and response unpacking against plain-Python versions."""

import datetime as dt

import brute
import pyarrow.parquet as pq
import pytest
from compare import diff_rows

from tickwise.plans import topics


def _rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def _naive(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _ticks(messages, fields):
    out = []
    for m in messages:
        row = {"partition": m["partition"], "offset": m["offset"], "timestamp": _naive(m["timestamp"])}
        row.update(brute.decode_payload(m["value"], fields))
        out.append(row)
    return out


def _assert_same(df, want_dicts, cols=None):
    cols = cols or df.columns
    got = [tuple(r) for r in df.collect()]
    want = [tuple(w[c] for c in cols) for w in want_dicts]
    problems = diff_rows(got, want)
    assert not problems, "\n".join(problems)


@pytest.fixture(scope="module", params=["small", "odd"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_decode_asset_messages(spark, data_dir):
    want = _ticks(_rows(data_dir, "asset_messages"), brute.ASSET_FIELDS)
    _assert_same(topics.decode_asset_messages(spark, data_dir), want)


def test_decode_exchange_messages(spark, data_dir):
    want = _ticks(_rows(data_dir, "exchange_messages"), brute.EXCHANGE_FIELDS)
    _assert_same(topics.decode_exchange_messages(spark, data_dir), want)


def test_asset_windows_and_closed_windows(spark, data_dir):
    messages = _rows(data_dir, "asset_messages")
    ticks = _ticks(messages, brute.ASSET_FIELDS)
    want = brute.windows(ticks, "id", brute.ASSET_FIRSTS, brute.ASSET_MEANS)
    _assert_same(topics.asset_windows(spark, data_dir), want)
    cutoff = max(_naive(m["timestamp"]) for m in messages) - dt.timedelta(seconds=60)
    _assert_same(topics.closed_asset_windows(spark, data_dir), [w for w in want if w["window_end"] <= cutoff])


def test_exchange_windows_and_closed_windows(spark, data_dir):
    messages = _rows(data_dir, "exchange_messages")
    ticks = _ticks(messages, brute.EXCHANGE_FIELDS)
    want = brute.windows(ticks, "exchangeId", brute.EXCHANGE_FIRSTS, brute.EXCHANGE_MEANS)
    _assert_same(topics.exchange_windows(spark, data_dir), want)
    cutoff = max(_naive(m["timestamp"]) for m in messages) - dt.timedelta(seconds=60)
    _assert_same(topics.closed_exchange_windows(spark, data_dir), [w for w in want if w["window_end"] <= cutoff])


def test_window_tick_counts(spark, data_dir):
    ticks = _ticks(_rows(data_dir, "asset_messages"), brute.ASSET_FIELDS)
    for t in ticks:
        p = t["priceUsd"]
        t["_priced"] = 1 if (p is not None and p == p) else 0
        t["_one"] = 1
    counts = {}
    for w in brute.windows(ticks, "id", [], ["_one"]):
        counts[(w["window_start"], w["id"])] = None
    got = topics.window_tick_counts(spark, data_dir)
    rows = got.collect()
    assert len(rows) == len(counts)
    assert sum(r["ticks"] for r in rows) == 2 * len(ticks)
    assert sum(r["priced_ticks"] for r in rows) == 2 * sum(t["_priced"] for t in ticks)


def _response_windows(records, fields, key, firsts, means, exchanges):
    ticks = []
    for r in records:
        if (r["feed"] == "exchanges") != exchanges:
            continue
        t = brute.type_record(r["record"], fields)
        for name, kind in fields:
            if kind == "i" and t[name] is not None and not -32768 <= t[name] <= 32767:
                t[name] = None
        t.update(timestamp=_naive(r["finished_at"]), poll_id=r["poll_id"], pos=r["pos"])
        ticks.append(t)
    return brute.windows(ticks, key, firsts, means, order_keys=("timestamp", "poll_id", "pos"))
