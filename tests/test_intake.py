import datetime as dt

from pyspark.sql import functions as F

from relaydesk.plans import intake as I
from tests.helpers import T0, requests_df


def test_api_ticket_defaults(spark):
    # Made-up requests and customer names.
    reqs = requests_df(spark, [
        (1, I.TICKETS_ROUTE, "{}"),
        (2, I.TICKETS_ROUTE, '{"name":null,"issue":""}'),
        (3, I.TICKETS_ROUTE, '{"name":"Kim","status":"Closed"}'),
        (4, I.TICKETS_ROUTE, '{"name":"Kim","status":"Closed"}'),
        (5, I.TICKETS_ROUTE, "{bad"), (6, I.TICKETS_ROUTE, "[]"), (7, I.TICKETS_ROUTE, "null"),
        (8, I.TICKETS_ROUTE, None),
    ])
    rows = {r.seq: r for r in I.api_tickets(reqs).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert (rows[1].customer_name, rows[1].issue_description, rows[1].status) == ("Unknown", "No description", "Open")
    assert (rows[2].customer_name, rows[2].issue_description) == (None, "")
    assert rows[3].status == rows[4].status == "Open"
    assert rows[3].ticket_id != rows[4].ticket_id
    again = {r.seq: r.ticket_id for r in I.api_tickets(reqs).collect()}
    assert again == {s: r.ticket_id for s, r in rows.items()}


def test_portal_validation(spark):
    # Made-up requests and customer names.
    reqs = requests_df(spark, [
        (1, I.PORTAL_ROUTE, '{"customer_name":"Kim","issue":null}'),
        (2, I.PORTAL_ROUTE, '{"name":"Kim","issue":"x"}'),
        (3, I.PORTAL_ROUTE, '{}'),
        (4, I.PORTAL_ROUTE, None),
        (5, I.PORTAL_ROUTE, '{"customer_name":"","issue":"y","priority":" Low "}'),
    ])
    rows = {r.seq: r for r in I.portal_tickets(reqs).collect()}
    assert (rows[1].status_code, rows[1].priority, rows[1].issue) == (200, "Normal", None)
    assert (rows[2].status_code, rows[2].missing, rows[2].ticket_id) == (400, ["customer_name"], None)
    assert rows[3].missing == ["customer_name", "issue"]
    assert (rows[4].status_code, rows[4].missing) == (500, [])
    assert (rows[5].status_code, rows[5].customer_name, rows[5].priority) == (200, "", " Low ")


def test_alert_subject_cut_and_errors(spark):
    # Made-up alert requests.
    s100, s101 = "x" * 100, "y" * 101
    reqs = requests_df(spark, [
        (1, I.ALERTS_ROUTE, '{"subject":"%s"}' % s100), (2, I.ALERTS_ROUTE, '{"subject":"%s"}' % s101),
        (3, I.ALERTS_ROUTE, '{"subject":null}'), (4, I.ALERTS_ROUTE, None), (5, I.ALERTS_ROUTE, '{"message":5}'),
        (6, I.ALERTS_ROUTE, '{"subject":"é%s"}' % ("z" * 100)),
    ])
    out = {r.seq: r for r in I.alert_outcomes(reqs).collect()}
    assert out[1].subject == s100 and out[2].subject == "y" * 100
    assert out[3].status_code == 500 and out[5].status_code == 500
    assert (out[4].status_code, out[4].subject, out[4].message) == (200, I.DEFAULT_ALERT_SUBJECT,
                                                                     I.DEFAULT_ALERT_MESSAGE)
    assert len(out[6].subject) == 100


def test_union_law(spark, sf001):
    api = I.api_ticket_intake(spark, sf001).count()
    portal = I.portal_ticket_intake(spark, sf001).where(F.col("status_code") == 200).count()
    union = I.ticket_table_union(spark, sf001)
    assert union.count() == api + portal
    assert union.select("ticket_id").distinct().count() == api + portal


def test_outcomes_one_per_request(spark, sf001):
    out = I.request_outcomes(spark, sf001)
    distinct = spark.read.parquet(f"{sf001}/api_requests.parquet").select("seq").distinct().count()
    assert out.count() == distinct == out.select("seq").distinct().count()
    assert out.where(F.col("status_code").isNull()).count() == 0
    assert out.where((F.col("status_code") != 200) & F.col("error").isNull()).count() == 0


def test_retried_tickets(spark):
    # Made-up tickets: alike ones at 0, 40, 90 and 200 s, and one that differs only in a null.
    alike = ("api", "Ann", "Broken", "Open", None, None)
    rows = [(i, *alike[:1], f"t{i}", *alike[1:], T0 + dt.timedelta(seconds=s, milliseconds=900 * (i == 2)))
            for i, s in enumerate([0, 40, 90, 200])]
    rows += [(9, "api", "t9", "Ann", "Broken", "Open", "", None, T0 + dt.timedelta(seconds=10)),
             (8, "api", "t8", "Bob", "Broken", "Open", None, None, T0), (7, "api", "t7", "Bob", "Broken", "Open", None, None, T0)]
    tickets = spark.createDataFrame(rows, "seq long, source string, ticket_id string, customer_name string, "
                                          "issue_description string, status string, issue string, priority string, received_at timestamp")
    for seconds in (7, 60, 3600):
        found = sorted(map(tuple, I.ticket_retries(tickets, bucket_seconds=seconds).collect()))
        assert found == [(1, "api", "t1", 0, 40), (2, "api", "t2", 0, 50), (8, "api", "t8", 7, 0)]
