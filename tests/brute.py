"""Plain-Python versions of the decoding and windowing rules, used as oracles.

They follow the written rules one record at a time, with no Spark, so a
Spark job and this code agree only if both implement the same rules.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

ASSET_FIELDS = [("id", "s"), ("rank", "i"), ("symbol", "s"), ("name", "s"), ("supply", "d"),
                ("maxSupply", "d"), ("marketCapUsd", "d"), ("volumeUsd24Hr", "d"), ("priceUsd", "d"),
                ("changePercent24Hr", "d"), ("vwap24Hr", "d"), ("explorer", "s")]
EXCHANGE_FIELDS = [("exchangeId", "s"), ("name", "s"), ("rank", "i"), ("percentTotalVolume", "d"),
                   ("volumeUsd", "d"), ("tradingPairs", "i")]
ASSET_FIRSTS = ["rank", "symbol", "name"]
ASSET_MEANS = ["supply", "marketCapUsd", "volumeUsd24Hr", "priceUsd", "changePercent24Hr", "vwap24Hr"]
EXCHANGE_FIRSTS = ["name", "rank", "tradingPairs"]
EXCHANGE_MEANS = ["percentTotalVolume", "volumeUsd"]


def parse_object(text: str):
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def decode_payload(value: bytes, fields) -> dict:
    obj = parse_object(value.decode("utf-8", "replace")) if value else None
    out = {}
    for name, kind in fields:
        v = None if obj is None else obj.get(name)
        if kind == "s":
            out[name] = v if isinstance(v, str) else None
        elif kind == "i":
            ok = isinstance(v, int) and not isinstance(v, bool) and -32768 <= v <= 32767
            out[name] = v if ok else None
        else:
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
            out[name] = float(v) if ok else None
    return out


def mean(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    if any(isinstance(v, float) and math.isnan(v) for v in vals):
        return float("nan")
    return math.fsum(vals) / len(vals)


def epoch_micros(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_micros(us: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=us)


def windows(ticks, key, firsts, means, time_key="timestamp", order_keys=("timestamp", "partition", "offset")):
    """ticks: dicts.  Returns rows keyed by (window_start, key)."""
    groups = defaultdict(list)
    size, slide = 10_000_000, 5_000_000
    for t in ticks:
        us = epoch_micros(t[time_key])
        last_start = us - us % slide
        for start in (last_start, last_start - slide):
            if start <= us < start + size:
                groups[(start, t[key])].append(t)
    out = []
    for (start, k), rows in groups.items():
        first = min(rows, key=lambda r: tuple(epoch_micros(r[o]) if o == time_key else r[o] for o in order_keys))
        row = {"window_start": from_micros(start), "window_end": from_micros(start + size), key: k}
        for f in firsts:
            row[f] = first[f]
        for m in means:
            row[m] = mean([r[m] for r in rows])
        out.append(row)
    return out


INT_TEXT = re.compile(r"^\s*([+-]?[0-9]+)\s*$")
DEC_TEXT = re.compile(r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$")


def text_int(v):
    if not isinstance(v, str):
        return None
    m = INT_TEXT.match(v)
    if not m:
        return None
    n = int(m.group(1))
    return n if -2**31 <= n < 2**31 else None


def text_double(v):
    if not isinstance(v, str):
        return None
    m = DEC_TEXT.match(v)
    return float(m.group(1)) if m else None


def member_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def unpack(poll_rows):
    """poll_rows: dicts.  One record per element of accepted responses."""
    seen = set()
    out = []
    for r in poll_rows:
        k = (r["poll_id"], r["feed"])
        if k in seen:
            continue
        seen.add(k)
        if r["status"] != 200 or r["body"] is None:
            continue
        obj = parse_object(r["body"])
        if obj is None or not isinstance(obj.get("data"), list):
            continue
        for pos, el in enumerate(obj["data"]):
            rec = {m: member_text(v) for m, v in el.items()} if isinstance(el, dict) else None
            out.append({"poll_id": r["poll_id"], "feed": r["feed"], "pos": pos, "record": rec,
                        "finished_at": r["finished_at"]})
    return out


def type_record(rec, fields):
    out = {}
    for name, kind in fields:
        v = None if rec is None else rec.get(name)
        out[name] = text_int(v) if kind == "i" else text_double(v) if kind == "d" else v
    return out
