"""The whole gateway log in one run.

Every request is answered once, and what it stores (a ticket, an alert or headline scores)
becomes visible together with its response. Requests that already have a response are left
out before anything is parsed, so a rerun, or a run over a longer log, handles only new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaydesk.functions.keys import stable_id
from relaydesk.operators.table_set import TableSet
from relaydesk.plans import headlines as H
from relaydesk.plans import intake as I
from relaydesk.session import new_work_dir
from relaydesk.sources.tables import read_events, read_table

TABLES = {
    "tickets": "seq long, source string, ticket_id string, customer_name string, issue_description string, "
               "status string, issue string, priority string",
    "alerts": "seq long, topic string, message_id string, subject string, message string",
    "headline_scores": "seq long, company string, page_id long, rank int, headline string, sentiment_score int",
    "responses": "seq long, route string, status_code int, record_id string, stored int, message string",
}
TICKET_CREATED = "Ticket created successfully!"
ALERT_SENT = "Alert broadcasted successfully!"


def gateway_responses(requests: DataFrame, docs: DataFrame, scores: DataFrame, topic: str = I.DEFAULT_TOPIC) -> DataFrame:
    """One response per request: its status, the id of the record it stored and the number of
    records. ``scores`` holds the stored headline scores."""
    done = I.outcomes(requests, docs)
    ok, is_alert = F.col("status_code") == 200, F.col("route") == I.ALERTS_ROUTE
    record = F.coalesce("ticket_id", F.when(ok & is_alert, stable_id("alert", F.lit(topic), F.col("seq"))))
    counts = scores.groupBy("seq").agg(F.count("*").alias("scored"))
    return (done.withColumn("record_id", record).join(counts, "seq", "left")
            .select("seq", "route", "status_code", "record_id",
                    F.when(F.col("record_id").isNotNull(), 1).otherwise(F.coalesce("scored", F.lit(0))).cast("int").alias("stored"),
                    F.when(ok & is_alert, ALERT_SENT).when(F.col("ticket_id").isNotNull(), TICKET_CREATED).alias("message")))


def process_gateway(tables: TableSet, requests: DataFrame, docs: DataFrame, pages: DataFrame,
                    topic: str = I.DEFAULT_TOPIC) -> None:
    """Handle the ``requests`` that have no response yet and commit all tables at once."""
    new = requests.join(tables.read("responses").select("seq"), "seq", "left_anti")
    if new.isEmpty():
        return
    run = tables.start()
    run.write("tickets", I.ticket_rows(new))
    run.write("alerts", I.build_alerts(new, topic))
    scores = run.write("headline_scores", H.sentiment_rows(H.answer_requests(new, pages)))
    run.write("responses", gateway_responses(new, docs, scores, topic))
    run.commit()


def store_gateway(spark: SparkSession, base: str, out: str) -> TableSet:
    """Tables ``tickets``, ``alerts``, ``headline_scores`` and ``responses`` in ``out``."""
    tables = TableSet(spark, out, TABLES)
    process_gateway(tables, read_events(spark, base, "api_requests"), read_table(spark, base, "parsed_docs"),
                    read_table(spark, base, "news_pages"))
    return tables


def gateway_processing(spark: SparkSession, base: str) -> DataFrame:
    """The response to every request in ``base``, after storing all records in a new folder."""
    return store_gateway(spark, base, new_work_dir(spark, "gateway_processing")).read("responses")
