"""The whole gateway log in one run: what is stored, and what survives a run that stops."""

import pytest

from relaydesk.operators import table_set
from relaydesk.plans import gateway
from relaydesk.sources.tables import read_events, read_table


def rows(df, *columns) -> list:
    return sorted(map(str, df.select(*columns).collect() if columns else df.collect()))


@pytest.fixture(scope="module")
def inputs(spark, sf0001):
    return read_events(spark, sf0001, "api_requests"), read_table(spark, sf0001, "parsed_docs"), read_table(spark, sf0001, "news_pages")


def test_stopped_runs_and_reruns(spark, inputs, scratch_dir, monkeypatch):
    requests, docs, pages = inputs
    whole = table_set.TableSet(spark, f"{scratch_dir}/whole", gateway.TABLES)
    gateway.process_gateway(whole, requests, docs, pages)
    tables = table_set.TableSet(spark, f"{scratch_dir}/parts", gateway.TABLES)
    write = table_set.Run.write

    def stopping(run, table, df):
        if table == stopping.at:
            raise RuntimeError("stopped")
        return write(run, table, df)

    # The first half of the log, then all of it; each run is stopped before each of its later writes.
    for part in (requests.where("seq % 2 = 0"), requests):
        before = [rows(tables.read(t)) for t in gateway.TABLES]
        monkeypatch.setattr(table_set.Run, "write", stopping)
        for stopping.at in ("alerts", "responses"):
            with pytest.raises(RuntimeError):
                gateway.process_gateway(tables, part, docs, pages)
            assert [rows(tables.read(t)) for t in gateway.TABLES] == before
        monkeypatch.setattr(table_set.Run, "write", write)
        gateway.process_gateway(tables, part, docs, pages)
    gateway.process_gateway(tables, requests, docs, pages)
    assert len(tables.runs()) == 2
    for table in gateway.TABLES:
        assert rows(tables.read(table)) == rows(whole.read(table)), table
