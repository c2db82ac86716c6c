"""relaydesk: support, document, sentiment and athlete-telemetry jobs on Spark.

Every job is a DataFrame -> DataFrame transform over declared-schema inputs, so the
same logic runs in batch and inside Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
