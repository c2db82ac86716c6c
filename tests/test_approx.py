"""Approximate reports stay within their stated error on every day, at sf0.1."""

import math
import os

from pyspark.sql import functions as F

from relaydesk.plans import intake as I
from relaydesk.plans import telemetry as TM


def test_distinct_estimates_within_five_percent(spark, sf001):
    base = os.path.join(os.path.dirname(sf001), "sf0.1")
    tickets = I.ticket_rows(I.requests_on(spark, base, [I.TICKETS_ROUTE, I.PORTAL_ROUTE]))
    exact = {r.day: r.n for r in tickets.groupBy(F.to_date(F.col("received_at")).alias("day"))
             .agg(F.countDistinct("customer_name").alias("n")).collect()}
    for r in I.distinct_ticket_customers_approx(spark, base).collect():
        assert abs(r.approx_customers - exact[r.day]) <= 0.05 * exact[r.day], r.day
    valid = TM.valid_vitals(spark.read.parquet(f"{base}/vitals_messages.parquet").distinct())
    exact = {r.day: r.n for r in valid.groupBy(F.to_date("sent_at").alias("day"))
             .agg(F.countDistinct("athlete").alias("n")).collect()}
    for r in TM.distinct_athletes_daily_approx(spark, base).collect():
        assert abs(r.approx_athletes - exact[r.day]) <= 0.05 * exact[r.day], r.day


def test_quantiles_within_rank_tolerance(spark, sf001):
    table = TM.vitals_ingest(spark, sf001)
    values = {}
    for r in table.select("athlete", "hr").collect():
        values.setdefault(r.athlete, []).append(r.hr)
    for r in TM.hr_quantiles_approx(spark, sf001).collect():
        hrs = sorted(values[r.athlete])
        n = len(hrs)
        slack = math.ceil(0.01 * n)
        for q, got in ((0.5, r.hr_p50), (0.95, r.hr_p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(hrs) if v == got]
            assert any(abs(k - target) <= slack for k in ranks), (r.athlete, q)
