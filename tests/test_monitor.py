"""Monitor parsing and measurements against a brute-force Python reading of the same rules."""

from __future__ import annotations

import collections
import datetime as dt
import ipaddress
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from linkwatch.operators import monitor as mon
from linkwatch.plans import monitor_jobs as mj

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _no_constants(name):
    raise ValueError(name)


def strict_loads(text):
    return json.loads(text, parse_constant=_no_constants)


def to_int(v):
    """Brute-force integer conversion: JSON numbers truncate, booleans count, digit strings parse."""
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if -(2**31) <= v < 2**31 else None
    if isinstance(v, float):
        if v != v or v in (float("inf"), float("-inf")):
            return None
        r = int(v)
        return r if -(2**31) <= r < 2**31 else None
    if isinstance(v, str):
        s = v.strip(WS)
        if re.fullmatch(r"[+-]?\d+", s) and all(ch.isdecimal() for ch in s.lstrip("+-")):
            r = int(s)
            return r if -(2**31) <= r < 2**31 else None
    return None


def classify(value):
    """(outcome, reason, fields) for one raw value, written straight from the rules."""
    if value is None:
        return "dropped", None, None
    try:
        top = strict_loads(value)
    except ValueError:
        return "dropped", None, None
    if not isinstance(top, list) or not top or not isinstance(top[0], dict):
        return "dropped", None, None
    m = top[0]
    if not all(k in m for k in ("ct_code", "app_version", "ip", "ext")):
        return "dropped", None, None
    if m.get("action_code") not in (mon.CON, mon.FAIL) or not isinstance(m.get("action_code"), str):
        return "dropped", None, None
    ext = m["ext"]
    if isinstance(ext, dict):
        if "is_appa" not in ext:
            return "dropped", None, None
    elif isinstance(ext, str):
        if "is_appa" not in ext:
            return "dropped", None, None
        try:
            ext = strict_loads(ext)
        except ValueError:
            return "rejected", "ext_not_object", None
        if not isinstance(ext, dict) or "is_appa" not in ext:
            return "rejected", "ext_not_object", None
    else:
        return "dropped", None, None
    appa = to_int(ext["is_appa"])
    if appa is None:
        return "rejected", "is_appa_not_integer", None
    code = to_int(ext["res_errorcode"]) if "res_errorcode" in ext else -1
    if code is None:
        return "rejected", "res_errorcode_not_integer", None
    stype = to_int(ext["server_type"]) if "server_type" in ext else -1
    if stype is None:
        return "rejected", "server_type_not_integer", None
    if "svrip" in ext:
        s = ext["svrip"]
        if not isinstance(s, str):
            return "rejected", "svrip_not_text", None
        svrip = "svr_ip_null" if s.strip(WS) == "" else s
    else:
        svrip = "svr_ip_missing"

    def text(x):
        if x is None or isinstance(x, str):
            return x
        return json.dumps(x, separators=(",", ":"))

    return "accepted", None, {
        "ct_code": text(m["ct_code"]),
        "app_version": text(m["app_version"]),
        "ip": text(m["ip"]),
        "action_code": m["action_code"],
        "ext_is_appa": appa,
        "ext_svrip": svrip,
        "ext_res_errorcode": code,
        "ext_server_type": stype,
    }


def load_ranges(path):
    rows = pq.read_table(path).to_pylist()
    usable = {(r["ip_start"], r["ip_end"], r["record"]) for r in rows if 0 <= r["ip_start"] <= r["ip_end"] <= 2**32 - 1}
    return sorted(usable)


def locate(ip, ranges):
    if not isinstance(ip, str) or not re.fullmatch(r"[0-9]{1,3}(\.[0-9]{1,3}){3}", ip):
        return ("unknown",) * 4
    parts = [int(p) for p in ip.split(".")]
    if any(p > 255 for p in parts):
        return ("unknown",) * 4
    n = (parts[0] << 24) | (parts[1] << 16) | (parts[2] << 8) | parts[3]
    for lo, hi, rec in ranges:
        if lo <= n <= hi:
            f = rec.split("\t")
            if len(f) < 5:
                return ("unknown",) * 4
            return (f[0], f[1], f[2], f[4].split("/")[0])
    return ("unknown",) * 4


@pytest.fixture(scope="module")
def reference_events(sf001):
    raw = pq.read_table(os.path.join(sf001, "telemetry_raw.parquet")).to_pylist()
    allow_lines = pq.read_table(os.path.join(sf001, "allow_list.parquet")).to_pylist()
    allow = {r["line"].strip(WS) for r in allow_lines} - {""}
    ranges = load_ranges(os.path.join(sf001, "ip_ranges.parquet"))
    records = {}
    for r in raw:
        records[(r["kafka_partition"], r["kafka_offset"])] = r
    events, rejects = {}, {}
    for key, r in records.items():
        outcome, reason, f = classify(r["value"])
        if outcome == "rejected":
            rejects[key] = reason
        elif outcome == "accepted":
            s = f["ext_svrip"]
            status = s if s in ("svr_ip_missing", "svr_ip_null") else ("svr_ip_valid" if s in allow else "svr_ip_invalid")
            events[key] = dict(f, kafka_ts=r["kafka_ts"], ext_svrip_status=status, loc=locate(f["ip"], ranges))
    return events, rejects


def test_events_match_reference(spark, sf001, reference_events):
    events, _ = reference_events
    got = {
        (r.kafka_partition, r.kafka_offset): r
        for r in mj.connection_events(spark, sf001).collect()
    }
    assert set(got) == set(events)
    for key, exp in events.items():
        g = got[key]
        assert (g.ct_code, g.app_version, g.action_code) == (exp["ct_code"], exp["app_version"], exp["action_code"]), key
        assert (g.ext_is_appa, g.ext_res_errorcode, g.ext_server_type) == (
            exp["ext_is_appa"],
            exp["ext_res_errorcode"],
            exp["ext_server_type"],
        ), key
        assert (g.ext_svrip, g.ext_svrip_status) == (exp["ext_svrip"], exp["ext_svrip_status"]), key
        assert (g.country, g.province, g.city, g.isp) == exp["loc"], key


def test_rejects_match_reference(spark, sf001, reference_events):
    events, rejects = reference_events
    got = {(r.kafka_partition, r.kafka_offset): r.reason for r in mj.rejected_messages(spark, sf001).collect()}
    assert got == rejects
    assert not set(got) & set(events)


def _minute(ts):
    return ts.replace(second=0, microsecond=0)


def test_measurements_match_reference(spark, sf001, reference_events):
    events, _ = reference_events
    per_minute = collections.defaultdict(collections.Counter)
    per_server = collections.defaultdict(collections.Counter)
    for e in events.values():
        t = _minute(e["kafka_ts"]).replace(tzinfo=None)
        c = per_minute[t]
        fail = e["action_code"] == mon.FAIL
        con = not fail
        c["intact"] += 1
        c["fail"] += fail
        c["ds"] += con and e["ext_is_appa"] == 0
        c["dgf"] += fail and e["ext_is_appa"] == 0 and e["ext_server_type"] == 100
        c["dmf"] += fail and e["ext_server_type"] == 101
        c["aps"] += con and e["ext_is_appa"] == 1
        c["agf"] += fail and e["ext_is_appa"] == 1 and e["ext_server_type"] == 100
        if fail:
            per_server[(t, e["ext_svrip"])]["total_fail"] += 1
            if e["ext_is_appa"] == 0 and e["ext_server_type"] == 100:
                per_server[(t, e["ext_svrip"])]["direct_gateway_fail"] += 1
            if e["ext_server_type"] == 101:
                per_server[(t, e["ext_svrip"])]["direct_msgrepeater_fail"] += 1
            if e["ext_is_appa"] == 1 and e["ext_server_type"] == 100:
                per_server[(t, e["ext_svrip"])]["appa_gateway_fail"] += 1
    totals = {
        "direct_gateway_fail": lambda c: c["ds"] + c["dgf"] + c["dmf"],
        "direct_msgrepeater_fail": lambda c: c["ds"] + c["dgf"] + c["dmf"],
        "appa_gateway_fail": lambda c: c["aps"] + c["agf"],
        "total_fail": lambda c: c["intact"],
    }
    for name, total in totals.items():
        exp = {
            (t, s): (cnt[name], total(per_minute[t])) for (t, s), cnt in per_server.items() if cnt[name] > 0
        }
        rows = getattr(mj, name)(spark, sf001).collect()
        got = {(r.time, r.ext_svrip): (r.fail_count, r.total_count) for r in rows}
        assert got == exp, name


def test_location_info_matches_reference(spark, sf001, reference_events):
    events, _ = reference_events
    exp = collections.Counter(
        (_minute(e["kafka_ts"]).replace(tzinfo=None), e["action_code"], e["ext_svrip_status"], *e["loc"])
        for e in events.values()
    )
    got = {
        (r.time, r.action_code, r.ext_svrip_status, r.country, r.province, r.city, r.isp): r["count"]
        for r in mj.location_info(spark, sf001).collect()
    }
    assert got == dict(exp)


# --- hand-made messages for each rule ------------------------------------------------

# All messages below are made up for the test.
BASE_EXT = {"is_appa": 0, "svrip": "192.0.2.1", "server_type": 100}


def msg(ext=BASE_EXT, **over):
    m = {"ct_code": "web", "app_version": "1.0", "ip": "10.0.0.1", "action_code": mon.FAIL, "ext": ext}
    m.update(over)
    return json.dumps([m])


CASES = [
    ("junk", "dropped", None),
    ("[]", "dropped", None),
    (json.dumps({"ct_code": 1}), "dropped", None),
    ("[{'ct_code': 'web'}]", "dropped", None),
    (json.dumps(["just text"]), "dropped", None),
    (msg() + " trailing", "dropped", None),
    (msg() + "]", "dropped", None),
    (msg()[:-1] + ", 5]", "accepted", None),
    (msg(ct_code=None), "accepted", None),
    (json.dumps([{"app_version": "1", "ip": "1", "action_code": mon.CON, "ext": BASE_EXT}]), "dropped", None),
    (msg(action_code="MSG_SERVER_FAIL"), "dropped", None),
    (msg(ext=None), "dropped", None),
    (msg(ext=json.dumps(BASE_EXT)), "accepted", None),
    (msg(ext="is_appa"), "rejected", "ext_not_object"),
    (msg(ext="{is_appa: 0}"), "rejected", "ext_not_object"),
    (msg(ext={"svrip": "x"}), "dropped", None),
    (msg(ext={"is_appa": "1"}), "accepted", None),
    (msg(ext={"is_appa": True}), "accepted", None),
    (msg(ext={"is_appa": 1.9}), "accepted", None),
    (msg(ext={"is_appa": " ١ "}), "accepted", None),
    (msg(ext={"is_appa": None}), "rejected", "is_appa_not_integer"),
    (msg(ext={"is_appa": "x"}), "rejected", "is_appa_not_integer"),
    (msg(ext={"is_appa": "1.9"}), "rejected", "is_appa_not_integer"),
    (msg(ext={"is_appa": 0, "res_errorcode": None}), "rejected", "res_errorcode_not_integer"),
    (msg(ext={"is_appa": 0, "server_type": "gw"}), "rejected", "server_type_not_integer"),
    (msg(ext={"is_appa": 0, "svrip": None}), "rejected", "svrip_not_text"),
    (msg(ext={"is_appa": 0, "svrip": 5}), "rejected", "svrip_not_text"),
    ('[{"ct_code":"a","ct_code":"b","app_version":"1","ip":"1","action_code":"msg_server_con","ext":{"is_appa":0}}]',
     "accepted", None),
]


def test_hand_made_messages(spark):
    from linkwatch.functions.jsonx import enable_last_key_wins

    enable_last_key_wins(spark)
    rows = [(0, i, dt.datetime(2026, 3, 2, 0, 0, i), None, v) for i, (v, _, _) in enumerate(CASES)]
    raw = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_key string, value string")
    got = {r.kafka_offset: r for r in mon.classify_messages(raw).collect()}
    for i, (value, outcome, reason) in enumerate(CASES):
        assert (got[i].outcome, got[i].reason) == (outcome, reason), value
        assert classify(value)[:2] == (outcome, reason), value
    assert got[len(CASES) - 1].ct_code == "b"
    assert got[19].ext_is_appa == 1 and got[18].ext_is_appa == 1


def test_svrip_forms(spark):
    from linkwatch.functions.jsonx import enable_last_key_wins

    enable_last_key_wins(spark)
    forms = {"absent": None, "blank": "", "tab": "\t", "padded": " 192.0.2.1", "port": "192.0.2.1:80", "plain": "192.0.2.1"}
    rows = []
    for i, (name, s) in enumerate(forms.items()):
        ext = {"is_appa": 0} if s is None else {"is_appa": 0, "svrip": s}
        rows.append((0, i, dt.datetime(2026, 3, 2), None, msg(ext=ext)))
    raw = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, msg_key string, value string")
    allow = spark.createDataFrame([("192.0.2.1",)], "svrip string")
    acc = mon.accepted_messages(mon.classify_messages(raw))
    got = {r.kafka_offset: (r.ext_svrip, r.ext_svrip_status) for r in mon.svrip_status(acc, allow).collect()}
    assert got == {
        0: ("svr_ip_missing", "svr_ip_missing"),
        1: ("svr_ip_null", "svr_ip_null"),
        2: ("svr_ip_null", "svr_ip_null"),
        3: (" 192.0.2.1", "svr_ip_invalid"),
        4: ("192.0.2.1:80", "svr_ip_invalid"),
        5: ("192.0.2.1", "svr_ip_valid"),
    }


def test_ip_range_check_and_overlap_refusal(spark):
    from linkwatch.sources import lookups

    # Made-up ranges: two overlapping, one inverted, one repeated, one short record.
    rows = [
        (100, 200, "a\tb\tc\td\te"),
        (150, 250, "a\tb\tc\td\te2"),
        (300, 100, "x\tx\tx\tx\tx"),
        (400, 500, "r\tr\tr\tr\tr"),
        (400, 500, "r\tr\tr\tr\tr"),
        (600, 700, "short"),
        (65530, 65545, "z\tz\tz\tz\tz"),
        (65540, 65541, "y\ty\ty\ty\ty"),
    ]
    df = spark.createDataFrame(rows, "ip_start long, ip_end long, record string")
    got = {(r.ip_start, r.record, r.reason, r.copies) for r in lookups.ip_range_check(df).collect()}
    assert got == {
        (100, "a\tb\tc\td\te", "overlap", 1),
        (150, "a\tb\tc\td\te2", "overlap", 1),
        (300, "x\tx\tx\tx\tx", "inverted", 1),
        (400, "r\tr\tr\tr\tr", "repeated", 2),
        (600, "short", "short_record", 1),
        (65530, "z\tz\tz\tz\tz", "overlap", 1),
        (65540, "y\ty\ty\ty\ty", "overlap", 1),
    }
    with pytest.raises(ValueError):
        lookups.ip_lookup_table(df).count()
    ok = df.where("ip_start in (400, 600, 300)")
    table = lookups.ip_lookup_table(ok)
    events = spark.createDataFrame([("0.0.1.144",), ("0.0.2.100",), ("0.0.1.143",), ("bad",), (None,)], "ip string")
    got = {r.ip: (r.country, r.isp) for r in lookups.geolocate(events, "ip", table).collect()}
    assert got == {
        "0.0.1.144": ("r", "r"),
        "0.0.2.100": ("unknown", "unknown"),
        "0.0.1.143": ("unknown", "unknown"),
        "bad": ("unknown", "unknown"),
        None: ("unknown", "unknown"),
    }


def test_allow_list_entries(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "allow_list.parquet")).to_pylist()
    exp = {}
    for r in rows:
        s = r["line"].strip(WS)
        if s:
            first, n = exp.get(s, (r["line_no"], 0))
            exp[s] = (min(first, r["line_no"]), n + 1)
    got = {r.svrip: (r.first_line, r.copies) for r in mj.allow_list_entries(spark, sf001).collect()}
    assert got == exp


def test_odd_tables_run(spark, odd_dir):
    for fn in (mj.connection_events, mj.rejected_messages, mj.total_fail, mj.location_info):
        fn(spark, odd_dir).count()
