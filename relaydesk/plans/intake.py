"""Gateway intake: request bodies, support tickets, portal tickets and alerts.

Requests arrive as ``(seq, route, received_at, body)`` rows; rows repeating a ``seq``
are capture copies of one request. Each route's handler decides one outcome per
request, and accepted requests become ticket or alert rows with stable ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relaydesk.functions import json_body as J
from relaydesk.functions.keys import stable_id
from relaydesk.functions.times import utc_day
from relaydesk.operators.joins import left_join_spread
from relaydesk.operators.ranking import top_n
from relaydesk.operators.sequence import with_last, with_previous
from relaydesk.sources.tables import drop_copies, read_events, read_table

TICKETS_ROUTE = "POST /tickets"
PORTAL_ROUTE = "POST /portal/tickets"
ALERTS_ROUTE = "POST /alerts"
COPILOT_ROUTE = "POST /copilot/ask"
SUPPORT_ROUTE = "POST /support/ask"
ANALYZE_ROUTE = "POST /analyze"
ASK_ROUTES = (COPILOT_ROUTE, SUPPORT_ROUTE)

DEFAULT_ALERT_SUBJECT = "Automated System Alert"
DEFAULT_ALERT_MESSAGE = "A new critical event occurred."
DEFAULT_TOPIC = "system-alerts"
MAX_SUBJECT_CHARS = 100
MASKED_ERROR = "Internal Server Error"


def requests_on(spark: SparkSession, base: str, routes) -> DataFrame:
    """Requests of the given routes, one row per ``seq`` (filter first, then dedupe)."""
    raw = read_table(spark, base, "api_requests").where(F.col("route").isin(list(routes)))
    return drop_copies(raw, "api_requests")


# ---------------------------------------------------------------- body parsing

def classify_bodies(requests: DataFrame) -> DataFrame:
    """Adds body_kind and key_count to each request."""
    parsed = J.attach_parsed(requests)
    return (parsed.withColumn("body_kind", F.col("_kind"))
            .withColumn("key_count", F.when(F.col("_kind") == "object", J.key_count(F.col("body"))).cast("int"))
            .drop("_val", "_kind", "_obj"))


def request_body_parsing(spark: SparkSession, base: str) -> DataFrame:
    reqs = read_events(spark, base, "api_requests")
    return classify_bodies(reqs).select("seq", "route", "received_at", "body_kind", "key_count")


# ---------------------------------------------------------------- API tickets

def api_tickets(requests: DataFrame) -> DataFrame:
    """Tickets from API requests whose body is one JSON object; fixed defaults."""
    parsed = J.attach_parsed(requests.where(F.col("route") == TICKETS_ROUTE), keys=["name", "issue"])
    return (parsed.where(F.col("_obj").isNotNull())
            .select("seq", "received_at",
                    stable_id("ticket", F.lit(TICKETS_ROUTE), F.col("seq")).alias("ticket_id"),
                    J.member_text_or("name", "Unknown").alias("customer_name"),
                    J.member_text_or("issue", "No description").alias("issue_description"),
                    F.lit("Open").alias("status")))


API_TICKET_COLUMNS = ["seq", "ticket_id", "customer_name", "issue_description", "status"]
PORTAL_COLUMNS = ["seq", "status_code", "missing", "ticket_id", "customer_name", "issue", "priority"]
TICKET_COLUMNS = ["seq", "source", "ticket_id", "customer_name", "issue_description", "status", "issue", "priority"]


def api_ticket_intake(spark: SparkSession, base: str) -> DataFrame:
    return api_tickets(requests_on(spark, base, [TICKETS_ROUTE])).select(*API_TICKET_COLUMNS)


# ---------------------------------------------------------------- portal tickets

PORTAL_REQUIRED = ("customer_name", "issue")


def missing_members(keys, prefix: str = "_m_") -> Column:
    """The absent keys among ``keys`` (members attached by ``attach_parsed``), in order."""
    return F.array_compact(F.array(*[F.when(F.col(prefix + k).isNull(), F.lit(k)) for k in keys]))


def portal_status(kind: Column) -> Column:
    return (F.when(kind != "object", F.lit(500))
            .when(F.size(missing_members(PORTAL_REQUIRED)) > 0, F.lit(400)).otherwise(F.lit(200)))


def portal_tickets(requests: DataFrame) -> DataFrame:
    """Every portal request with status 200, 400 (missing keys) or 500 (not an object)."""
    parsed = J.attach_parsed(requests.where(F.col("route") == PORTAL_ROUTE),
                             keys=["customer_name", "issue", "priority"])
    status = portal_status(F.col("_kind")).cast("int")
    accepted = F.col("status_code") == 200
    return (parsed.withColumn("status_code", status)
            .select("seq", "received_at", "status_code",
                    F.when(F.col("status_code") == 400, missing_members(PORTAL_REQUIRED))
                    .otherwise(F.array().cast("array<string>")).alias("missing"),
                    F.when(accepted, stable_id("ticket", F.lit(PORTAL_ROUTE), F.col("seq"))).alias("ticket_id"),
                    F.when(accepted, J.member_text("customer_name")).alias("customer_name"),
                    F.when(accepted, J.member_text("issue")).alias("issue"),
                    F.when(accepted, J.member_text_or("priority", "Normal")).alias("priority")))


def portal_ticket_intake(spark: SparkSession, base: str) -> DataFrame:
    return portal_tickets(requests_on(spark, base, [PORTAL_ROUTE])).select(*PORTAL_COLUMNS)


# ---------------------------------------------------------------- one ticket table

def union_tickets(api: DataFrame, portal: DataFrame) -> DataFrame:
    """Both ticket shapes in one table; attributes a shape lacks are null. The
    request's ``received_at`` rides along for daily reports."""
    api_rows = api.select("seq", "received_at", F.lit("api").alias("source"), "ticket_id", "customer_name",
                          "issue_description", "status")
    portal_rows = (portal.where(F.col("status_code") == 200)
                   .select("seq", "received_at", F.lit("portal").alias("source"), "ticket_id", "customer_name",
                           "issue", "priority"))
    return (api_rows.unionByName(portal_rows, allowMissingColumns=True)
            .select(*TICKET_COLUMNS, "received_at"))


def ticket_rows(requests: DataFrame) -> DataFrame:
    return union_tickets(api_tickets(requests), portal_tickets(requests))


def ticket_table_union(spark: SparkSession, base: str) -> DataFrame:
    return ticket_rows(requests_on(spark, base, [TICKETS_ROUTE, PORTAL_ROUTE])).select(*TICKET_COLUMNS)


def top_ticket_customers(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The ``n`` names with most tickets; ties by name in code-point order (Spark
    compares strings by their UTF-8 bytes, which is code-point order)."""
    tickets = ticket_table_union(spark, base).where(F.col("customer_name").isNotNull())
    counts = tickets.groupBy("customer_name").agg(
        F.count("*").alias("tickets"),
        F.count(F.when(F.col("source") == "api", 1)).alias("api_tickets"),
        F.count(F.when(F.col("source") == "portal", 1)).alias("portal_tickets"))
    return top_n(counts, [F.desc("tickets"), F.asc("customer_name")], n) \
        .select("rank", "customer_name", "tickets", "api_tickets", "portal_tickets")


def distinct_ticket_customers_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    tickets = ticket_rows(requests_on(spark, base, [TICKETS_ROUTE, PORTAL_ROUTE]))
    return (tickets.groupBy(utc_day(F.col("received_at")).alias("day"))
            .agg(F.count("*").alias("tickets"),
                 F.approx_count_distinct("customer_name", rsd).alias("approx_customers")))


RETRY_WINDOW_SECONDS = 60
ALIKE = ("source", "customer_name", "issue_description", "issue", "priority")


def ticket_retries(tickets: DataFrame, window_s: int = RETRY_WINDOW_SECONDS, bucket_seconds: int = 3600) -> DataFrame:
    """Tickets received at most ``window_s`` seconds after one just like them, each with the
    ``seq`` of the latest such ticket that is no retry itself.

    Alike tickets are compared by a digest, so long texts are not shuffled, and in ranges of
    time, so a very common ticket is spread over tasks.
    """
    rows = tickets.select("seq", "source", "ticket_id", "received_at", F.unix_micros("received_at").alias("micros"),
                          F.sha2(F.to_json(F.struct(*ALIKE)), 256).alias("alike"))
    bucket, order = F.floor(F.col("micros") / (bucket_seconds * 1_000_000)), ["received_at", "seq"]
    gap = F.col("micros") - F.col("before.micros")
    known = with_previous(rows, ["alike"], order, ["micros"], bucket, "before").withColumn("gap", gap).drop("before")
    retry = F.coalesce(F.col("gap") <= window_s * 1_000_000, F.lit(False))
    return (with_last(known, ["alike"], order, F.when(~retry, F.col("seq")), bucket, "first_seq").where(retry)
            .select("seq", "source", "ticket_id", "first_seq", F.floor(F.col("gap") / 1_000_000).cast("long").alias("gap_s")))


def retried_tickets(spark: SparkSession, base: str, window_s: int = RETRY_WINDOW_SECONDS) -> DataFrame:
    return ticket_retries(ticket_rows(requests_on(spark, base, [TICKETS_ROUTE, PORTAL_ROUTE])), window_s)


# ---------------------------------------------------------------- alerts

def _not_text(member: Column) -> Column:
    """A member that is present but not a JSON string (null included)."""
    return member.isNotNull() & ~(F.coalesce(J.is_string(member), F.lit(False)) & ~J.is_json_null(member))


def alert_status(body: Column, kind: Column) -> Column:
    """200 or 500; a null body counts as an empty object."""
    bad = _not_text(F.col("_m_subject")) | _not_text(F.col("_m_message"))
    return F.when(body.isNull(), F.lit(200)).when((kind != "object") | bad, F.lit(500)).otherwise(F.lit(200))


def alert_outcomes(requests: DataFrame, topic: str = DEFAULT_TOPIC,
                   default_message: str = DEFAULT_ALERT_MESSAGE) -> DataFrame:
    """Every alert request with status 200 or 500; accepted ones carry the alert."""
    parsed = J.attach_parsed(requests.where(F.col("route") == ALERTS_ROUTE), keys=["subject", "message"])
    ok = F.col("status_code") == 200
    subject = F.substring(J.member_text_or("subject", DEFAULT_ALERT_SUBJECT), 1, MAX_SUBJECT_CHARS)
    return (parsed.withColumn("status_code", alert_status(F.col("body"), F.col("_kind")).cast("int"))
            .select("seq", "received_at", "status_code",
                    F.when(ok, F.lit(topic)).alias("topic"),
                    F.when(ok, stable_id("alert", F.lit(topic), F.col("seq"))).alias("message_id"),
                    F.when(ok, subject).alias("subject"),
                    F.when(ok, J.member_text_or("message", default_message)).alias("message")))


def build_alerts(requests: DataFrame, topic: str = DEFAULT_TOPIC,
                 default_message: str = DEFAULT_ALERT_MESSAGE) -> DataFrame:
    return (alert_outcomes(requests, topic, default_message).where(F.col("status_code") == 200)
            .select("seq", "topic", "message_id", "subject", "message"))


def alert_broadcast(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC,
                    default_message: str = DEFAULT_ALERT_MESSAGE) -> DataFrame:
    return build_alerts(requests_on(spark, base, [ALERTS_ROUTE]), topic, default_message)


# ---------------------------------------------------------------- outcomes

OUTCOME_MEMBERS = ("customer_name", "issue", "subject", "message", "document_id", "question")


def ask_document_ids(requests: DataFrame) -> DataFrame:
    """Requests parsed once, with ``document_id`` (a non-empty string, else NULL) and
    the raw ``question`` member."""
    parsed = J.attach_parsed(requests, keys=OUTCOME_MEMBERS)
    doc_id = J.string_of(F.col("_m_document_id"))
    return parsed.withColumn("document_id", F.when(doc_id != F.lit(""), doc_id))


def outcomes(requests: DataFrame, docs: DataFrame | None = None) -> DataFrame:
    """One status per request, as each route's handler decides it.

    ``docs`` needs only a ``document_id`` column and is required when ask routes are
    present; the lookup is a left join of the requests to the distinct known ids.
    """
    reqs = ask_document_ids(requests)
    if docs is None:
        joined = reqs.withColumn("_found", F.lit(None).cast("boolean"))
    else:
        known = docs.select("document_id").distinct().withColumn("_found", F.lit(True))
        joined = left_join_spread(reqs, known, "document_id", "seq")
    kind = F.col("_kind")
    is_obj = kind == "object"
    route = F.col("route")
    status = (F.when(route == TICKETS_ROUTE, F.when(is_obj, 200).otherwise(500))
              .when(route == PORTAL_ROUTE, portal_status(kind))
              .when(route == ALERTS_ROUTE, alert_status(F.col("body"), kind))
              .when(route.isin(*ASK_ROUTES),
                    F.when(~is_obj | F.col("document_id").isNull(), 500)
                    .when(~F.coalesce(F.col("_found"), F.lit(False)), 404).otherwise(200))
              .when(route == ANALYZE_ROUTE,
                    F.when(kind.isin("absent", "malformed"), 400).when(~is_obj, 500).otherwise(200)))
    code = F.col("status_code")
    error = (F.when(code == 200, F.lit(None).cast("string"))
             .when((code == 500) & route.isin(PORTAL_ROUTE, SUPPORT_ROUTE), F.lit(MASKED_ERROR))
             .when(code == 404,
                   F.when(route == COPILOT_ROUTE, F.lit("Document not found in database."))
                   .otherwise(F.lit("Document not found.")))
             .when((code == 400) & (route == PORTAL_ROUTE),
                   F.concat(F.lit("Missing required field(s): "),
                            F.array_join(missing_members(PORTAL_REQUIRED), ", ")))
             .when(code == 400, F.lit("Request body is missing or is not valid JSON."))
             .when(route.isin(*ASK_ROUTES) & is_obj, F.lit("document_id must be a non-empty string."))
             .when((route == ALERTS_ROUTE) & is_obj, F.lit("subject and message must be strings."))
             .otherwise(F.lit("Request body is not a valid JSON object.")))
    return (joined.withColumn("status_code", status.cast("int"))
            .withColumn("error", error)
            .withColumn("ticket_id", F.when((code == 200) & route.isin(TICKETS_ROUTE, PORTAL_ROUTE),
                                            stable_id("ticket", route, F.col("seq"))))
            .select("seq", "route", "received_at", "status_code", "error", "document_id", "ticket_id"))


def request_outcomes(spark: SparkSession, base: str) -> DataFrame:
    reqs = read_events(spark, base, "api_requests")
    docs = read_table(spark, base, "parsed_docs").select("document_id")
    return outcomes(reqs, docs).select("seq", "route", "status_code", "error")


def ticket_volume_daily(spark: SparkSession, base: str) -> DataFrame:
    out = outcomes(requests_on(spark, base, [TICKETS_ROUTE, PORTAL_ROUTE]))
    return (out.groupBy(utc_day(F.col("received_at")).alias("day"), "route", "status_code")
            .agg(F.count("*").alias("requests")))


def alert_quality_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day: alert requests, alerts published, requests refused (500), subjects
    cut to the limit, and alerts sent with the default subject or message."""
    parsed = J.attach_parsed(requests_on(spark, base, [ALERTS_ROUTE]), keys=["subject", "message"])
    ok = alert_status(F.col("body"), F.col("_kind")) == 200
    subject = J.string_of(F.col("_m_subject"))
    return (parsed.groupBy(utc_day(F.col("received_at")).alias("day"))
            .agg(F.count("*").alias("requests"), F.count(F.when(ok, 1)).alias("published"),
                 F.count(F.when(~ok, 1)).alias("refused"),
                 F.count(F.when(ok & (F.length(subject) > MAX_SUBJECT_CHARS), 1)).alias("subjects_cut"),
                 F.count(F.when(ok & F.col("_m_subject").isNull(), 1)).alias("default_subject"),
                 F.count(F.when(ok & F.col("_m_message").isNull(), 1)).alias("default_message")))


def portal_priority_mix(spark: SparkSession, base: str) -> DataFrame:
    """Accepted portal tickets per UTC day and priority exactly as sent (the priority is
    never validated, so this shows what clients actually send)."""
    tickets = portal_tickets(requests_on(spark, base, [PORTAL_ROUTE])).where(F.col("status_code") == 200)
    return (tickets.groupBy(utc_day(F.col("received_at")).alias("day"), "priority")
            .agg(F.count("*").alias("tickets")))
