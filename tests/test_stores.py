"""Jobs that keep tables: a second run changes nothing."""

import pytest

from relaydesk import cli

TABLES = {
    "store_ticket_intake": {"tickets": "ticket_id", "ticket_outcomes": "seq"},
    "store_alert_broadcast": {"outbox": "message_id"},
    "store_document_answers": {"documents": "document_id", "document_rejects": "event_seq", "answers": "seq"},
    "store_document_backfill": {"documents": "document_id", "backfilled": "document_id"},
    "store_dead_letters": {"dead_letters": "message_id"},
}


@pytest.mark.parametrize("job", TABLES)
def test_second_run_adds_nothing(spark, sf001, scratch_dir, job):
    def keys():
        return {t: sorted(r[0] for r in spark.read.parquet(f"{scratch_dir}/{t}").select(key).collect())
                for t, key in TABLES[job].items()}

    cli.main([job, sf001, scratch_dir])
    first = keys()
    assert all(len(found) == len(set(found)) > 0 for found in first.values())
    cli.main([job, sf001, scratch_dir])
    assert keys() == first


def test_outcomes_name_their_tickets(spark, sf001, scratch_dir):
    cli.main(["store_ticket_intake", sf001, scratch_dir])
    tickets = {(r.seq, r.ticket_id) for r in spark.read.parquet(f"{scratch_dir}/tickets").collect()}
    outcomes = spark.read.parquet(f"{scratch_dir}/ticket_outcomes").where("status_code = 200").collect()
    assert {(r.seq, r.ticket_id) for r in outcomes} == tickets
