"""Plain-Python models of the jobs, written from their descriptions.

They run row by row on small tables read with pyarrow and serve as the
brute-force side of the tests.
"""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq

R = 6378100.0
DECIMAL = re.compile(r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$")


class Num(str):
    """A JSON number kept as the text it was written as."""


def loads(text):
    return json.loads(text, parse_float=Num, parse_int=Num,
                      parse_constant=lambda s: Num(s))


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def lenient(text):
    if text is None:
        return None
    m = DECIMAL.match(str(text))
    if not m:
        return None
    v = float(m.group(1))
    return v if math.isfinite(v) else None


def hav(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = (math.sin((p2 - p1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin((math.radians(lon2) - math.radians(lon1)) / 2) ** 2)
    return 2 * R * math.asin(math.sqrt(min(max(h, 0.0), 1.0)))


def is_num(x):
    return isinstance(x, Num) and x not in ("NaN", "Infinity", "-Infinity")


def decode_point(value):
    """(status, lon, lat, pop, old_females) of one point-topic value."""
    if value is None:
        return ("null_value", None, None, None, None)
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return ("bad_encoding", None, None, None, None)
    try:
        o = loads(text)
    except ValueError:
        return ("bad_json", None, None, None, None)
    if not isinstance(o, dict):
        return ("bad_json", None, None, None, None)
    g = o.get("geometry")
    c = g.get("coordinates") if isinstance(g, dict) else None
    if not isinstance(c, list) or len(c) < 2 or not is_num(c[0]) or not is_num(c[1]):
        return ("bad_geometry", None, None, None, None)
    p = o.get("properties")
    p = p if isinstance(p, dict) else {}

    def text_of(k):
        v = p.get(k)
        return None if v is None else str(v)

    return ("ok", float(c[0]), float(c[1]), text_of("pop"), text_of("old_females"))


def point_messages(folder):
    """Distinct point-topic records decoded: key -> (ts, status, lon, lat, pop, old)."""
    out = {}
    for r in table(folder, "topic_records"):
        if r["topic"] != "grid.points.b128":
            continue
        key = (r["kafka_partition"], r["kafka_offset"])
        if key not in out:
            out[key] = (r["kafka_ts"], *decode_point(r["value"]))
    return out


def stored_docs(folder):
    docs = []
    for d in table(folder, "point_docs"):
        g = d["geometry"]
        c = g["coordinates"] if g else None
        ok = c is not None and len(c) >= 2 and c[0] is not None and c[1] is not None
        p = d["properties"] or {}
        docs.append([d["doc_id"], c[0] if ok else None, c[1] if ok else None, p.get("pop"),
                     p.get("old_females")])
    return docs


def merge(folder, tol=0.01):
    """Apply ok messages in order; returns (documents, {key: op})."""
    docs = stored_docs(folder)
    msgs = point_messages(folder)
    order = sorted((v[0], k[0], k[1]) for k, v in msgs.items() if v[1] == "ok")
    ops = {}
    for _, p, o in order:
        ts, status, lon, lat, pop, old = msgs[(p, o)]
        best = None
        for d in docs:
            if d[1] is None:
                continue
            if abs(d[2] - lat) > 1e-6:  # more than 10 cm apart in latitude
                continue
            dist = hav(d[1], d[2], lon, lat)
            if dist <= tol and (best is None or (dist, d[0]) < (best[0], best[1][0])):
                best = (dist, d)
        if best is None:
            docs.append([f"new-{p}-{o}", lon, lat, pop, old])
            ops[(p, o)] = "insert"
        else:
            d = best[1]
            d[1], d[2], d[3], d[4] = lon, lat, pop, old
            ops[(p, o)] = "update"
    return docs, ops


def flat(doc):
    return (0.0 if doc[1] is None else doc[1], 0.0 if doc[2] is None else doc[2],
            lenient(doc[3]) or 0.0, lenient(doc[4]) or 0.0)


def threshold(rows, fraction=0.75):
    """rows of (key, lon, lat, pop, old) -> kept rows in log units."""
    def lg(x):
        return math.log10(x + 1) if x + 1 > 0 else None
    logged = [(k, lon, lat, lg(p), lg(q)) for k, lon, lat, p, q in rows]
    mp = max((r[3] for r in logged if r[3] is not None), default=None)
    mq = max((r[4] for r in logged if r[4] is not None), default=None)
    return [r for r in logged if r[3] is not None and r[4] is not None
            and r[3] > fraction * mp and r[4] > fraction * mq]


KNOWN = ("insert", "update", "replace", "delete")


def events(folder):
    seen = {}
    for e in table(folder, "result_changes"):
        seen.setdefault(e["event_id"], e)
    return [e for e in seen.values() if e["op"] in KNOWN]


def apply_events(evts):
    state = {}
    for e in sorted(evts, key=lambda e: (e["cluster_time"], e["event_id"])):
        if e["op"] in ("insert", "replace"):
            state[e["doc_id"]] = e["full_document"]
        elif e["op"] == "update" and e["full_document"] is not None:
            state[e["doc_id"]] = e["full_document"]
        elif e["op"] == "delete":
            state[e["doc_id"]] = None
    return {k: v for k, v in state.items() if v is not None}


def parse_result(doc):
    try:
        o = json.loads(doc)
    except ValueError:
        return None
    if not isinstance(o, dict):
        return None
    g = o.get("geometry") or {}
    c = g.get("coordinates") or []
    p = o.get("properties") or {}

    def num(v):
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    return (num(c[0]) if len(c) > 0 else None, num(c[1]) if len(c) > 1 else None,
            num(p.get("pop")), num(p.get("old_females")))


def feature_parts(body):
    """(status, geometry_type, lon, lat, raster_val, obj) of one Feature text."""
    try:
        o = loads(body)
    except ValueError:
        return ("bad_json", None, None, None, None, None)
    return feature_object_parts(o)


def feature_object_parts(o):
    """``feature_parts`` of an already parsed Feature."""
    if not isinstance(o, dict):
        return ("bad_json", None, None, None, None, None)
    g = o.get("geometry")
    p = o.get("properties")
    rv = p.get("raster_val") if isinstance(p, dict) else None
    val = lenient(rv) if isinstance(rv, (str, Num)) else None
    if not isinstance(g, dict):
        return ("no_geometry", None, None, None, val, o)
    t = g.get("type")
    c = g.get("coordinates")
    lon = lat = None
    if t == "Point" and isinstance(c, list) and len(c) >= 2 and is_num(c[0]) and is_num(c[1]):
        lon, lat = float(c[0]), float(c[1])
    elif t == "Polygon":
        try:
            ring = [[float(v) for v in pos] for pos in c[0]]
            first = ring[:4]
            if first:
                lon = sum(p[0] for p in first) / len(first)
                lat = sum(p[1] for p in first) / len(first)
        except (TypeError, ValueError, IndexError):
            pass
    return ("ok", t, lon, lat, val, o)
