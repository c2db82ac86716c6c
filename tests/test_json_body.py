import json
import os

from pyspark.sql import functions as F

from relaydesk.functions import json_body as J
from relaydesk.plans import intake as I

# Made-up bodies covering each kind, including text after a value.
BODIES = {
    '{"a":1}': "object", ' {"a":1} ': "object", '{"a":1}\n': "object", '{"a":"x"}  \t\r\n': "object",
    '{"a":1} x': "malformed", '{"a":1}}': "malformed", '{"a":1}]': "malformed", '{"a":1}{"b":2}': "malformed",
    '{"a":1}, {"b":2}': "malformed", '{"a":1} // c': "malformed", "": "malformed", "   ": "malformed",
    "{bad": "malformed", "﻿{}": "malformed",
    "[]": "not_object", "null": "not_object", '""': "not_object", "7": "not_object", "true": "not_object",
    "[1, 2]": "not_object", None: "absent",
}


def test_body_kinds(spark):
    df = spark.createDataFrame([(b,) for b in BODIES], "body string")
    got = {r.body: r.kind for r in df.select("body", J.body_kind(F.col("body")).alias("kind")).collect()}
    assert got == BODIES


def test_absent_null_and_non_string_members(spark):
    df = spark.createDataFrame([('{"name": null, "issue": ""}',), ('{}',), ('{"name": 7507, "issue": {"a": [1]}}',),
                                ('{"name": " Kim ", "issue": "x"}',)], "body string")
    parsed = J.attach_parsed(df, keys=["name", "issue"])
    rows = parsed.select(J.member_text_or("name", "Unknown").alias("n"),
                         J.member_text_or("issue", "No description").alias("i")).collect()
    assert [(r.n, r.i) for r in rows] == [(None, ""), ("Unknown", "No description"), ("7507", '{"a": [1]}'),
                                          (" Kim ", "x")]


def test_members_keep_the_text_they_were_sent_with(spark):
    # Made-up values; keys also appear inside strings and nested objects, and one is escaped.
    sent = ['{"b": 1,  "a": 2}', "1.50", "1e3", "-0", "true", '[1, "name", {"issue" : "}"}]', "12345678901234567890.10",
            '{"name": {"x": ["]", "\\\\", "\\""]}, "é": "😀, "}', "[]", "{ }"]
    bodies = [f'{{"issue":"x, \\"name\\": 3", "o":{{"name":9}} , "{key}" :\n {value} {end}'
              for value in sent for key in ("name", "n\\u0061me") for end in ("}", ', "z": {"name": 1} } ')]
    df = J.attach_parsed(spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string"), keys=["name"])
    got = [r.n for r in df.select("i", J.member_text("name").alias("n")).orderBy("i").collect()]
    assert got == [value for value in sent for _ in range(4)]


def _python_kind(body):
    if body is None:
        return "absent", None, False
    state = {"open": False}

    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            state["open"] = True
        return dict(items)

    def constant(_):
        state["open"] = True
        return 0.0
    try:
        value = json.loads(body, object_pairs_hook=pairs, parse_constant=constant)
    except ValueError:
        return "malformed", None, state["open"]
    if isinstance(value, dict):
        return "object", len(value), state["open"]
    return "not_object", None, state["open"]


def test_every_request_body_matches_python(spark, sf001):
    for base in (sf001, os.path.join(os.path.dirname(sf001), "odd")):
        rows = I.request_body_parsing(spark, base).join(
            spark.read.parquet(f"{base}/api_requests.parquet").select("seq", "body").distinct(), "seq").collect()
        checked = 0
        for r in rows:
            kind, count, left_open = _python_kind(r.body)
            if left_open:
                continue
            assert (r.body_kind, r.key_count) == (kind, count), r.body
            checked += 1
        assert checked > 1000
