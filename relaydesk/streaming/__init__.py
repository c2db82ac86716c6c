"""Structured Streaming versions of the jobs.

Every stream runs its batch transform inside ``foreachBatch``. Capture copies and
redeliveries of one event are dropped by the stream's own ``dropDuplicates`` on the
event key, whose seen keys live in the versioned state store. Output goes to
epoch-partitioned Parquet sinks: micro-batch ``E`` appends under ``epoch=E``, a replayed
micro-batch appends the same rows again, and readers drop those copies; nothing is
ever deleted. What a micro-batch must know about earlier ones (a key's current image for the
change feed, a message's first attempts) lives in tables of :mod:`relaydesk.streaming.states`;
a replayed micro-batch sees exactly the rows it saw the first time.
"""
