"""Jobs re-derived in plain Python from the raw rows, on sf0.01 and the odd tables."""

import json
import os

import pytest
from relaydesk.plans import intake as I
from relaydesk.plans import telemetry as TM


class _Open(Exception):
    """A body whose result is left open (repeated keys or NaN)."""


def _loads(body):
    def pairs(items):
        if len({k for k, _ in items}) != len(items):
            raise _Open()
        return dict(items)

    def constant(_):
        raise _Open()
    try:
        return json.loads(body, object_pairs_hook=pairs, parse_constant=constant)
    except _Open:
        raise
    except (TypeError, ValueError):
        return _Open  # sentinel for malformed


def _text(v):
    return v if isinstance(v, str) or v is None else json.dumps(v, separators=(",", ":"))


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, sf001):
    return os.path.join(os.path.dirname(sf001), request.param)


def test_vitals_validation(spark, base):
    rows = spark.read.parquet(f"{base}/vitals_messages.parquet").select("msg_id", "batch_id", "body").distinct()
    got = {(r.msg_id, r.batch_id): r for r in TM.vitals_validation(spark, base).collect()}
    checked = 0
    for r in rows.collect():
        try:
            v = _loads(r.body)
        except _Open:
            continue
        if v is _Open or not isinstance(v, dict):
            exp = ("malformed", None, None, None, None)
        else:
            num = [k for k in ("hr", "pace") if isinstance(v.get(k), (int, float)) and not isinstance(v.get(k), bool)]
            strs = [k for k in ("athlete", "timestamp") if isinstance(v.get(k), str)]
            if any(k not in v for k in TM.VITALS_REQUIRED):
                err = "missing"
            elif any(not (isinstance(v[k], str) and v[k] != "") for k in ("athlete", "timestamp")) or len(num) < 2:
                err = "invalid"
            else:
                err = None
            exp = (err, v["athlete"] if "athlete" in strs else None, v["timestamp"] if "timestamp" in strs else None,
                   float(v["hr"]) if "hr" in num else None, float(v["pace"]) if "pace" in num else None)
        g = got[(r.msg_id, r.batch_id)]
        assert (g.error, g.athlete, g.timestamp, g.hr, g.pace) == exp, r.body
        checked += 1
    assert checked > 50


def test_activity_vault(spark, base):
    rows = spark.read.parquet(f"{base}/activity_messages.parquet").distinct().collect()
    table = {}
    for r in sorted(rows, key=lambda r: (r.batch_id, r.pos, r.msg_id)):
        try:
            v = _loads(r.body)
        except _Open:
            continue
        if v is _Open or not isinstance(v, dict):
            continue
        a = _text(v.get("athlete", "Unknown"))
        t = _text(v.get("timestamp", "0000-00-00T00:00:00Z"))
        if any(k in v and not isinstance(v[k], str) for k in ("athlete", "timestamp")) or not a or not t:
            continue
        table[(a, t)] = (_text(v.get("activity", "N/A")), _text(v.get("status", "Processed")), r.msg_id, r.batch_id)
    got = {(r.athlete_id, r.training_timestamp): (r.activity, r.status, r.msg_id, r.batch_id)
           for r in TM.activity_vault(spark, base).collect()}
    open_keys = set(got) ^ set(table)
    assert len(open_keys) <= 2  # bodies left open may or may not write
    assert all(got[k] == table[k] for k in set(got) & set(table))


def test_tickets(spark, base):
    rows = spark.read.parquet(f"{base}/api_requests.parquet").distinct().collect()
    api = {r.seq: r for r in I.api_ticket_intake(spark, base).collect()}
    portal = {r.seq: r for r in I.portal_ticket_intake(spark, base).collect()}
    for r in rows:
        if r.route not in (I.TICKETS_ROUTE, I.PORTAL_ROUTE):
            continue
        try:
            v = None if r.body is None else _loads(r.body)
        except _Open:
            continue
        obj = v if isinstance(v, dict) else None
        if r.route == I.TICKETS_ROUTE:
            if obj is None:
                assert r.seq not in api
            else:
                t = api[r.seq]
                assert (t.customer_name, t.issue_description) == (_text(obj.get("name", "Unknown")),
                                                                  _text(obj.get("issue", "No description")))
        else:
            p = portal[r.seq]
            if obj is None:
                assert p.status_code == 500
            elif "customer_name" not in obj or "issue" not in obj:
                assert (p.status_code, p.missing) == (400, [k for k in ("customer_name", "issue") if k not in obj])
            else:
                assert (p.status_code, p.customer_name, p.issue, p.priority) == (
                    200, _text(obj["customer_name"]), _text(obj["issue"]), _text(obj.get("priority", "Normal")))
