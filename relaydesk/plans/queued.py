"""Support tickets from the ticket queue.

A queued message opens at most one ticket, however often it was received: when it is within the
size cap, was delivered within its tries and holds a ticket. Everything else is set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaydesk.functions import json_body as J
from relaydesk.functions.keys import stable_id
from relaydesk.operators import sinks
from relaydesk.plans import delivery as DL
from relaydesk.plans.intake import TICKET_COLUMNS
from relaydesk.sources.tables import read_events, read_table

QUEUED_COLUMNS = ["message_id", *TICKET_COLUMNS[1:]]


def delivered_messages(messages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Messages within the size cap that got through, with their body."""
    admitted = messages.where(F.octet_length("body") <= DL.MAX_BYTES)
    return DL.route_messages(admitted, attempts).where(F.col("state") == "delivered").select("message_id", "body")


def open_tickets(messages: DataFrame) -> DataFrame:
    """Every message with the ticket it opens, or with the ``reason`` why it opens none.

    A body with the key ``customer_name`` is a portal ticket, which needs the key ``issue``; any other
    JSON object is an API ticket. Defaults are those of the gateway's two ticket routes.
    """
    parsed = J.attach_parsed(messages, keys=["customer_name", "name", "issue", "priority"])
    portal = F.col("_m_customer_name").isNotNull()
    reason = (F.when(F.col("_kind") != "object", F.lit("not_object"))
              .when(portal & F.col("_m_issue").isNull(), F.lit("missing_issue")))
    rows = parsed.withColumn("reason", reason).withColumn("_portal", F.when(F.col("reason").isNull(), portal))
    by_portal, by_api = F.col("_portal"), ~F.col("_portal")
    return rows.select(
        "message_id", "body", "reason",
        F.when(by_portal, F.lit("portal")).when(by_api, F.lit("api")).alias("source"),
        F.when(F.col("reason").isNull(), stable_id("ticket", F.lit("queue"), F.col("message_id"))).alias("ticket_id"),
        F.when(by_portal, J.member_text("customer_name")).when(by_api, J.member_text_or("name", "Unknown"))
        .alias("customer_name"),
        F.when(by_api, J.member_text_or("issue", "No description")).alias("issue_description"),
        F.when(by_api, F.lit("Open")).alias("status"),
        F.when(by_portal, J.member_text("issue")).alias("issue"),
        F.when(by_portal, J.member_text_or("priority", "Normal")).alias("priority"))


def queued_ticket_intake(spark: SparkSession, base: str) -> DataFrame:
    """The tickets that queued messages open."""
    messages, attempts = read_table(spark, base, "ticket_queue"), read_events(spark, base, "receive_attempts")
    return open_tickets(delivered_messages(messages, attempts)).where("reason IS NULL").select(*QUEUED_COLUMNS)


def store_queued_tickets(spark: SparkSession, base: str, out: str) -> None:
    """Adds to ``tickets``, and sets the other messages aside whole: ``oversized``, ``dead_letters``
    with their failures and ``unopened`` with the reason. Running again adds only what is new."""
    messages, attempts = read_table(spark, base, "ticket_queue"), read_events(spark, base, "receive_attempts")
    opened = open_tickets(delivered_messages(messages, attempts))
    tickets = opened.where("reason IS NULL").withColumn("seq", F.lit(None).cast("long"))
    sinks.store_tickets(tickets.select(*TICKET_COLUMNS), f"{out}/tickets")
    sinks.store_rejects(opened.where("reason IS NOT NULL").select("message_id", "body", "reason"),
                        f"{out}/unopened", "message_id")
    sinks.store_rejects(DL.rejected_messages(messages), f"{out}/oversized", "message_id")
    admitted = messages.where(F.octet_length("body") <= DL.MAX_BYTES)
    sinks.store_rejects(DL.dead_letters(DL.route_messages(admitted, attempts)), f"{out}/dead_letters", "message_id")
