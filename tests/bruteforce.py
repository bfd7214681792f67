"""Plain-Python model of the jobs, written straight from their rules.

It decodes payloads with the standard ``json`` module and computes every
measure with loops over sorted lists, so it shares no code with the Spark
implementation.  It is only fit for small tables.
"""

from __future__ import annotations

import json
import math
from decimal import Decimal
from collections import defaultdict

import pyarrow.parquet as pq

TS_MIN, TS_MAX = -(2**31), 2**31 - 1


def _reject_constant(name):
    raise ValueError(name)


def decode_value(value):
    """(reason, fields) for one payload; reason is None when valid."""
    if value is None or len(value) == 0:
        return "empty", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_json", None
    uid, etype = obj.get("uid"), obj.get("eventType")
    if not isinstance(uid, str) or not isinstance(etype, str):
        return "bad_field", None
    ts = obj.get("timestamp")
    if isinstance(ts, bool) or not isinstance(ts, int) or not (TS_MIN <= ts <= TS_MAX):
        return "bad_timestamp", None
    ip = obj.get("ip") if isinstance(obj.get("ip"), str) else None
    imp = obj.get("impressionId") if isinstance(obj.get("impressionId"), str) else None
    return None, {"uid": uid, "event_type": etype, "ts": ts, "ip": ip, "impression_id": imp}


def read_records(tables_dir):
    """Distinct records of both topic tables, keyed by coordinates."""
    records = {}
    for name in ("display_messages", "click_messages"):
        t = pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()
        for r in t:
            records[(r["topic"], r["kafka_partition"], r["kafka_offset"])] = r
    return records


def live_events(tables_dir):
    out = []
    for coord, r in read_records(tables_dir).items():
        reason, f = decode_value(r["value"])
        if reason is None:
            f = dict(f)
            f["coord"] = coord
            f["broker_ts"] = r["broker_ts"]
            f["is_click"] = f["event_type"] == "click"
            out.append(f)
    return out


def windows_of(t, size=1800, slide=300):
    first = t - (t % slide)
    s = first
    out = []
    while s > t - size:
        out.append(s)
        s -= slide
    return out


def group_windows(events, key="uid", size=1800, slide=300, time_of=None):
    groups = defaultdict(lambda: ([], []))
    for e in events:
        if e[key] is None:
            continue
        t = e["ts"] if time_of is None else time_of(e)
        for s in windows_of(t, size, slide):
            clicks, displays = groups[(e[key], s)]
            (clicks if e["is_click"] else displays).append(e["ts"])
    for v in groups.values():
        v[0].sort()
        v[1].sort()
    return groups


def gaps(c, mode="original"):
    g = [c[i + 1] - c[i] for i in range(len(c) - 1)]
    return g + [0] if (mode == "original" and c) else g


def delays(c, d, mode="original"):
    out = []
    for x in c:
        if mode == "original":
            if len(d) < 2 or x > d[-1]:
                continue
            before = [y for y in d if y < x]
            out.append(x - (before[-1] if before else d[0]))
        else:
            before = [y for y in d if y <= x]
            if before:
                out.append(x - before[-1])
    return out


def measures(c, d, mode="original"):
    n, m = len(c), len(d)
    res = {"clicks": n, "displays": m}
    res["ctr"] = n / m if m else None
    if n == 0:
        res["avg_gap"] = res["gap_variance"] = None
    else:
        s = c[-1] - c[0]
        q = sum((c[i + 1] - c[i]) ** 2 for i in range(n - 1))
        if mode == "original":
            res["avg_gap"] = s / n
            res["gap_variance"] = -1.0 if n == 1 else (n * q - s * s) / (n * n)
        else:
            res["avg_gap"] = 0.0 if n == 1 else s / (n - 1)
            k = n - 1
            res["gap_variance"] = -1.0 if n < 3 else (k * q - s * s) / (k * k)
    dl = delays(c, d, mode)
    res["avg_delay"] = sum(dl) / len(dl) if dl else None
    return res


def detect(groups, mode="original", thresholds=(0.3, 1.5, 2.0, 1.0), detectors=("ctr", "avg_gap", "click_delay")):
    t_ctr, t_gap, t_delay, t_var = thresholds
    out = []
    for (k, s), (c, d) in groups.items():
        m = measures(c, d, mode)
        checks = {
            "ctr": (m["ctr"], m["ctr"] is not None and m["ctr"] > t_ctr),
            "avg_gap": (m["avg_gap"], m["avg_gap"] is not None and 0 < m["avg_gap"] < t_gap),
            "click_delay": (m["avg_delay"], m["avg_delay"] is not None and m["avg_delay"] < t_delay),
            "gap_variance": (m["gap_variance"], m["gap_variance"] is not None and 0 <= m["gap_variance"] < t_var),
        }
        for name in detectors:
            v, hit = checks[name]
            if hit:
                out.append((k, s, name, v))
    return out


def java_double(v: float) -> str:
    """How the JVM prints a double: shortest round-trip digits, E notation outside [1e-3, 1e7)."""
    if v == 0:
        return "-0.0" if math.copysign(1, v) < 0 else "0.0"
    a = abs(v)
    if 1e-3 <= a < 1e7:
        return repr(v)
    sign, digits, exponent = Decimal(repr(a)).normalize().as_tuple()
    text = "".join(map(str, digits))
    exp10 = len(text) - 1 + exponent
    body = text[0] + "." + (text[1:] or "0")
    return ("-" if v < 0 else "") + f"{body}E{exp10}"
