"""Jobs that keep what they compute in tables of their own, under ``out``.

Every row has a stable key, and only rows with new keys are added, so a job can run again
over the same or a longer input.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from relaydesk.operators import sinks
from relaydesk.plans import delivery as DL
from relaydesk.plans import documents as D
from relaydesk.plans import intake as I
from relaydesk.plans import qa as Q
from relaydesk.sources.tables import read_events, read_table


def store_ticket_intake(spark: SparkSession, base: str, out: str) -> None:
    """``tickets``, and ``ticket_outcomes``: each request's status with its ticket id."""
    requests = I.requests_on(spark, base, [I.TICKETS_ROUTE, I.PORTAL_ROUTE])
    sinks.store_tickets(I.ticket_rows(requests).select(*I.TICKET_COLUMNS), f"{out}/tickets")
    answers = I.outcomes(requests).select("seq", "route", "status_code", "ticket_id", "error")
    sinks.append_new(answers, f"{out}/ticket_outcomes", ["seq"])


def store_alert_broadcast(spark: SparkSession, base: str, out: str) -> None:
    """``outbox``: the alerts to send, by topic."""
    sinks.publish_alerts(I.alert_broadcast(spark, base), f"{out}/outbox")


def store_document_parsing(spark: SparkSession, base: str, out: str) -> None:
    """``documents``, and ``document_rejects``: notifications set aside, with the reason."""
    sinks.store_documents(D.document_parsing(spark, base), f"{out}/documents")
    rejects = D.parse_rejects(read_events(spark, base, "object_events"), read_table(spark, base, "stored_objects"))
    sinks.store_rejects(rejects, f"{out}/document_rejects", "event_seq")


def store_document_backfill(spark: SparkSession, base: str, out: str) -> None:
    """``documents`` for the stored files that neither a notification nor an earlier run handled,
    and ``backfilled``: the id and filename of each."""
    documents = f"{out}/documents"
    store_document_parsing(spark, base, out)
    objects, earlier = read_table(spark, base, "stored_objects"), read_table(spark, base, "parsed_docs")
    known = earlier.unionByName(spark.read.schema(earlier.schema).parquet(documents)).select("filename")
    missed = D.missed_documents(objects, read_table(spark, base, "text_blocks"), known)
    # The report goes first: if the run stops between the two, the next one adds what is missing.
    sinks.append_new(missed.select("document_id", "filename"), f"{out}/backfilled", ["document_id"])
    sinks.store_documents(missed, documents)


def store_document_answers(spark: SparkSession, base: str, out: str) -> None:
    """``answers``: both question routes, answered from the earlier documents and from
    ``documents``, to which newly parsed ones are added first."""
    store_document_parsing(spark, base, out)
    earlier = read_table(spark, base, "parsed_docs")
    known = earlier.unionByName(spark.read.schema(earlier.schema).parquet(f"{out}/documents"))
    answers = Q.answer_requests(I.requests_on(spark, base, Q.ASK_ROUTES), known)
    sinks.append_new(answers.drop("received_at"), f"{out}/answers", ["seq"])


def store_dead_letters(spark: SparkSession, base: str, out: str) -> None:
    """``dead_letters``: messages that failed three times, whole."""
    routed = DL.route_messages(read_table(spark, base, "ticket_queue"), read_events(spark, base, "receive_attempts"))
    sinks.store_rejects(DL.dead_letters(routed), f"{out}/dead_letters", "message_id")
