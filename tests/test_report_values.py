"""Reports over hand-written rows, with the values that each must return.

All requests, documents, messages and files here are made up for the tests.
"""

import datetime as dt
import json
import tempfile

import pytest

from relaydesk.plans import  intake, qa, sentiment, telemetry
from tests.helpers import table_df

DAY = dt.datetime(2026, 3, 10)
D1, D2 = DAY.date(), DAY.date() + dt.timedelta(days=1)


def at(seconds=0, days=0):
    return DAY + dt.timedelta(days=days, seconds=seconds)


def folder(spark, **tables):
    base = tempfile.mkdtemp(prefix="relaydesk-rows-")
    for name, rows in tables.items():
        table_df(spark, name, rows).write.parquet(f"{base}/{name}.parquet")
    return base


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [str(v) for v in row])


# ---------------------------------------------------------------- requests

REQUESTS = [
    # route, body, status
    ("POST /tickets", '{"name": "Ann"}', 200),
    ("POST /tickets", "[]", 500),
    ("POST /tickets", None, 500),
    ("POST /portal/tickets", '{"customer_name": "Ann", "issue": null}', 200),
    ("POST /portal/tickets", '{"customer_name": "Ann"}', 400),
    ("POST /portal/tickets", "{bad", 500),
    ("POST /alerts", None, 200),
    ("POST /alerts", '{"subject": null}', 500),
    ("POST /alerts", '{"message": "m"}', 200),
    ("POST /copilot/ask", '{"document_id": "d1"}', 200),
    ("POST /copilot/ask", '{"document_id": "D1", "question": "q"}', 404),
    ("POST /support/ask", '{"document_id": ""}', 500),
    ("POST /support/ask", '{"document_id": 1}', 500),
    ("POST /support/ask", '{"document_id": "empty", "question": "q"}', 200),
    ("POST /analyze", None, 400),
    ("POST /analyze", "{} x", 400),
    ("POST /analyze", "null", 500),
    ("POST /analyze", "{}", 200),
]
DOCS = [("d1", "a.txt", "The warranty lasts two years. Shops open at nine.", "Processed"),
        ("d2", "b.txt", "Parcels arrive on Monday.", "Processed"), ("empty", "c.txt", "", "Processed")]


def test_each_request_has_the_status_its_route_decides(spark):
    requests = [(i, route, at(i), body) for i, (route, body, _) in enumerate(REQUESTS)]
    base = folder(spark, api_requests=requests + requests[:3], parsed_docs=DOCS)
    got = {r.seq: r for r in intake.request_outcomes(spark, base).collect()}
    assert {i: r.status_code for i, r in got.items()} == {i: status for i, (_, _, status) in enumerate(REQUESTS)}
    assert all((r.error is None) == (r.status_code == 200) and r.error != "" for r in got.values())
    assert {got[i].error for i in (5, 11, 12)} == {"Internal Server Error"}
    assert rows(intake.ticket_volume_daily(spark, base)) == [
        (D1, "POST /portal/tickets", 200, 1), (D1, "POST /portal/tickets", 400, 1),
        (D1, "POST /portal/tickets", 500, 1), (D1, "POST /tickets", 200, 1), (D1, "POST /tickets", 500, 2)]


def test_top_ticket_customers_breaks_ties_by_name(spark):
    api = [(i, "POST /tickets", at(i), json.dumps({"name": n} if n else {})) for i, n in enumerate(["b", "b ", "B", None])]
    portal = [(9, "POST /portal/tickets", at(9), '{"customer_name": "b", "issue": "x"}')]
    got = intake.top_ticket_customers(spark, folder(spark, api_requests=api + portal)).collect()
    assert [tuple(r) for r in got] == [(1, "b", 2, 1, 1), (2, "B", 1, 1, 0), (3, "Unknown", 1, 1, 0), (4, "b ", 1, 1, 0)]


@pytest.fixture(scope="module")
def questions(spark):
    asked = [
        # route, document, question, day
        ("POST /support/ask", "d1", "How long is the warranty?", 0),
        ("POST /support/ask", "d1", "I want a REFUND or a lawyer", 0),
        ("POST /support/ask", "d1", "Bananas?", 0),
        ("POST /support/ask", "d2", "Do you promise Monday?", 1),
        ("POST /support/ask", "d2", None, 1),
        ("POST /support/ask", "unknown", "refund", 1),
        ("POST /copilot/ask", "d2", "refund", 1),
        ("POST /copilot/ask", "empty", "Monday", 1),
    ]
    return folder(spark, parsed_docs=DOCS, api_requests=[
        (i, route, at(i, day), json.dumps({"document_id": doc, "question": q}))
        for i, (route, doc, q, day) in enumerate(asked)])


def test_guardrail_hits(spark, questions):
    assert rows(qa.guardrail_hits_daily(spark, questions)) == [
        (D1, "off_document", 1, 3), (D1, "refund", 1, 3), (D2, "commitment", 1, 2), (D2, "off_document", 1, 2)]


def test_fallback_rate(spark, questions):
    assert rows(qa.fallback_rate_daily(spark, questions)) == [
        (D1, "POST /support/ask", 3, 2, 2 / 3), (D2, "POST /copilot/ask", 2, 2, 1.0), (D2, "POST /support/ask", 2, 1, 0.5)]


def test_most_asked_documents(spark, questions):
    assert [tuple(r) for r in qa.most_asked_documents(spark, questions).orderBy("rank").collect()] == [
        (1, "d1", "a.txt", 3, 0, 3), (2, "d2", "b.txt", 3, 1, 2), (3, "empty", "c.txt", 1, 1, 0)]


def test_guarded_prompts(spark, questions):
    got = {r.seq: r for r in qa.guarded_prompts(spark, questions).collect()}
    assert set(got) == {0, 1, 2, 3, 4}
    assert got[4].user_prompt == "Here is the document:\nParcels arrive on Monday.\n\nUser Question: None"
    assert {(r.system, r.temperature) for r in got.values()} == {(qa.GUARDED_POLICY, 0.0)}


# ---------------------------------------------------------------- files and pages

def notice(*keys):
    return json.dumps({"Records": [{"eventName": "ObjectCreated:Put", "s3": {
        "bucket": {"name": "box"}, "object": {"key": k, "size": 1}}} for k in keys]})


def test_sentiment_labels_per_day(spark):
    texts = [("a", 0, "Profit and GROWTH"), ("b", 0, "profit"), ("c", 0, "a loss"), ("d", 1, "nothing"), ("e", 1, "")]
    files = [(f"{sentiment.TEXT_BUCKET}/{k}", sentiment.TEXT_BUCKET, k, at(days=day), text.encode()) for k, day, text in texts]
    assert rows(sentiment.sentiment_label_daily(spark, folder(spark, stored_objects=files))) == [
        (D1, "NEGATIVE", 1, -1.0), (D1, "POSITIVE", 2, 1.5), (D2, "NEUTRAL", 1, 0.0)]


# ---------------------------------------------------------------- telemetry

def reading(msg, batch, pos, time, hr, pace=5.0, sent=0, athlete="A"):
    body = json.dumps({"athlete": athlete, "timestamp": time, "hr": hr, "pace": pace})
    return (msg, batch, pos, at(sent), 1, body)


@pytest.fixture(scope="module")
def vitals(spark):
    sent = [
        reading("m1", 1, 0, "2026-03-09T23:59:50Z", 100, 6.0),
        reading("m2", 1, 1, "2026-03-10T00:00:00Z", 120),
        reading("m2", 1, 1, "2026-03-10T00:00:00Z", 120),  # logged twice
        reading("m2", 2, 0, "2026-03-10T00:00:00Z", 120),  # delivered again
        reading("m3", 3, 0, "2026-03-10T00:00:00Z", 140),  # a correction
        reading("m4", 3, 1, "2026-03-10T00:00:05Z", 160, 4.0),
        reading("m5", 3, 2, "2026-02-30T00:00:00Z", 99),   # no such day
        reading("m6", 3, 3, "2026-03-10T00:00:00Z", "high"),
    ]
    return folder(spark, vitals_messages=sent, activity_messages=[
        ("m2", 5, 0, at(), 1, "x"), ("m2", 7, 0, at(), 2, "y"), ("m9", 5, 1, at(), 1, "x"), ("m9", 5, 1, at(), 1, "x")])


def test_athlete_days(spark, vitals):
    assert rows(telemetry.athlete_daily_summary(spark, vitals)) == [
        ("A", D1 - dt.timedelta(days=1), 1, 100.0, 100.0, 6.0, 6.0), ("A", D1, 2, 150.0, 160.0, 4.5, 4.0)]


def test_only_new_readings_are_scored(spark, vitals):
    assert rows(telemetry.new_reading_features(spark, vitals)) == [
        (1, 0, "A", "2026-03-09T23:59:50Z", [100.0, 6.0]), (1, 1, "A", "2026-03-10T00:00:00Z", [120.0, 5.0]),
        (3, 1, "A", "2026-03-10T00:00:05Z", [160.0, 4.0]), (3, 2, "A", "2026-02-30T00:00:00Z", [99.0, 5.0])]


def test_redelivered_messages(spark, vitals):
    assert rows(telemetry.redelivered_messages(spark, vitals)) == [
        ("activity", "m2", 2, 5, 7, False), ("vitals", "m2", 2, 1, 2, True)]


def test_lateness(spark, vitals):
    # Lateness in order: -5, 0, 0, 0, 10 seconds.
    assert rows(telemetry.reading_lateness_quantiles_approx(spark, vitals)) == [(D1, 5, 0.0, 10.0, 10.0)]


# ---------------------------------------------------------------- delivery

@pytest.fixture(scope="module")
def queue(spark):
    day = 86_400
    messages = [("fresh", "q", at(1), "{}"), ("old", "q", at(0), "{}"), ("dead", "q", at(0, days=-13), "{}"),
                ("gone", "q", at(0, days=-13), "{}"), ("done", "r", at(0), "{}"), ("big", "r", at(0), "x" * 262_145)]
    tries = [("dead", False), ("dead", False), ("dead", False), ("dead", True), ("gone", False), ("done", False), ("done", True)]
    attempts = [(i, m, at(i), ok, "w2" if ok else "w1") for i, (m, ok) in enumerate(tries)]
    attempts.append((99, "done", at(day), True, "w2"))
    return folder(spark, ticket_queue=messages, receive_attempts=attempts + attempts[:2])
