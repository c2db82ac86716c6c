"""Run one job over a data folder and write its result.

    spark-submit --py-files relaydesk.zip relaydesk/cli.py headline_sentiment /data/raw /data/out/sentiment

or ``python -m relaydesk.cli ...`` for a local session. The output is Parquet unless
``--format`` says otherwise; ``--mode`` is a Spark save mode that never replaces
existing data. Jobs named ``store_...`` keep tables of their own in the output folder and
add only what is new, so they can be run again.
"""

from __future__ import annotations

import argparse

from relaydesk.plans import (anomaly, athletes, delivery, documents, drift, gateway, headlines, intake, qa, queued, sentiment,
                             stores, telemetry)
from relaydesk.session import build_session
from relaydesk.streaming import jobs as streams

MODULES = (headlines, intake, gateway, documents, qa, sentiment, telemetry, athletes, anomaly, delivery, drift, queued,
           streams)
STORES = (stores, gateway, athletes, queued)


def find_job(name: str):
    """The ``(spark, base)`` job called ``name`` in one of the job modules."""
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("base", help="folder holding the raw tables as <table>.parquet")
    parser.add_argument("out", help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "append", "ignore"],
                        help="how to treat an existing output; existing data is never replaced")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(f"relaydesk-{args.job}", master=args.master)
    if args.job.startswith("store_"):
        next(getattr(m, args.job) for m in STORES if hasattr(m, args.job))(spark, args.base, args.out)
        return
    find_job(args.job)(spark, args.base).write.format(args.format).mode(args.mode).save(args.out)


if __name__ == "__main__":
    main()
