"""Declared schemas of every input table. Nothing is ever inferred."""

from pyspark.sql import types as T

API_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("route", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

QUEUE_MESSAGES = T.StructType([
    T.StructField("msg_id", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("receive_count", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

OBJECT_EVENTS = T.StructType([
    T.StructField("event_seq", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

STORED_OBJECTS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("bucket", T.StringType()),
    T.StructField("object_key", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

TEXT_BLOCKS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("block_type", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("page", T.IntegerType()),
])

PARSED_DOCS = T.StructType([
    T.StructField("document_id", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("extracted_text", T.StringType()),
    T.StructField("status", T.StringType()),
])

NEWS_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("company", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

TICKET_QUEUE = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("queue", T.StringType()),
    T.StructField("enqueued_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

RECEIVE_ATTEMPTS = T.StructType([
    T.StructField("attempt_seq", T.LongType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("attempted_at", T.TimestampType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("consumer", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

TABLES = {
    "api_requests": API_REQUESTS,
    "activity_messages": QUEUE_MESSAGES,
    "vitals_messages": QUEUE_MESSAGES,
    "object_events": OBJECT_EVENTS,
    "stored_objects": STORED_OBJECTS,
    "text_blocks": TEXT_BLOCKS,
    "parsed_docs": PARSED_DOCS,
    "news_pages": NEWS_PAGES,
    "ticket_queue": TICKET_QUEUE,
    "receive_attempts": RECEIVE_ATTEMPTS,
    "documents": DOCUMENTS,
}
