"""Strict JSON request bodies as column expressions, evaluated in the JVM.

A body is accepted only when it is exactly one JSON value, with JSON white space
(space, tab, CR, LF) allowed around it. Spark's variant parser stops after the first
value and ignores anything behind it, so the check parses wrappers instead:
``[body]`` must be an array of exactly one element, and ``{"k":body}`` must parse.
Text after the value either adds elements or breaks one of the two wrappers. Text
that survives the first wrapper must start with ``]``, so the second parse runs only
for bodies that contain a ``]`` at all.

Keys keep the difference between absent and null: :func:`field` is SQL NULL for an
absent key and a variant null for ``"key": null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def json_value(body: Column) -> Column:
    """The body's single JSON value as a variant; NULL when absent or not exactly one value."""
    as_array = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    first = F.try_variant_get(as_array, "$[0]", "variant")
    second = F.try_variant_get(as_array, "$[1]", "variant")
    member_ok = F.when(F.instr(body, "]") == 0, F.lit(True)).otherwise(
        F.try_parse_json(F.concat(F.lit('{"k":'), body, F.lit("}"))).isNotNull())
    return F.when(first.isNotNull() & second.isNull() & member_ok, first)


def is_object_text(body: Column) -> Column:
    """True when the (already validated) text starts with an object."""
    return F.regexp_like(body, F.lit(r"^[ \t\r\n]*\{"))


def body_kind(body: Column) -> Column:
    """'absent', 'object', 'not_object' or 'malformed'."""
    value = json_value(body)
    return (F.when(body.isNull(), F.lit("absent"))
            .when(value.isNull(), F.lit("malformed"))
            .when(is_object_text(body), F.lit("object"))
            .otherwise(F.lit("not_object")))


def field(obj: Column, key: str) -> Column:
    """Top-level member ``key`` as a variant: SQL NULL when absent, variant null when null."""
    return F.try_variant_get(obj, f"$.{key}", "variant")


def is_json_null(value: Column) -> Column:
    return F.is_variant_null(value)


def is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == F.lit("STRING")


def is_number(value: Column) -> Column:
    return F.regexp_like(F.schema_of_variant(value), F.lit(_NUMBER_TYPES))


#: Cuts valid JSON into strings, brackets, colons, commas and what lies between them.
_PIECES = r'(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"|[\[\]{}:,]|[^"\[\]{}:,]++'


def sent_text(body: Column, key: str) -> Column:
    """The text of top-level member ``key`` exactly as the valid object ``body`` holds it,
    without the white space around it; '' when the object has no such member.

    A fold over the pieces of the body keeps the nesting depth, the last string of the outer
    object (its key, when a colon follows) and where the wanted value begins and ends.
    """
    def step(s: Column, piece: Column) -> Column:
        outer, first = s["depth"] == 1, F.substring(piece, 1, 1)
        name = F.when(F.contains(piece, F.lit("\\")),
                      F.get_json_object(F.concat(F.lit('{"k":'), piece, F.lit("}")), "$.k")) \
            .otherwise(F.substring(piece, F.lit(2), F.char_length(piece) - 2))
        begins = outer & (piece == ":") & (s["name"] == key) & (s["begin"] == 0)
        ends = outer & piece.isin(",", "}") & (s["begin"] > 0) & (s["end"] == 0)
        deeper = F.when(piece.isin("{", "["), 1).when(piece.isin("}", "]"), -1).otherwise(0)
        return F.struct((s["depth"] + deeper).alias("depth"), (s["at"] + F.char_length(piece)).alias("at"),
                        F.when(outer & (first == '"'), name).otherwise(s["name"]).alias("name"),
                        F.when(begins, s["at"] + 1).otherwise(s["begin"]).alias("begin"),
                        F.when(ends, s["at"]).otherwise(s["end"]).alias("end"))

    start = F.struct(F.lit(0).alias("depth"), F.lit(1).alias("at"), F.lit(None).cast("string").alias("name"),
                     F.lit(0).alias("begin"), F.lit(0).alias("end"))
    return F.aggregate(F.regexp_extract_all(body, F.lit(_PIECES), F.lit(0)), start, step,
                       lambda s: F.btrim(F.substring(body, s["begin"], s["end"] - s["begin"]), F.lit(" \t\r\n")))


def member_text(key: str, body: str = "body", prefix: str = "_m_") -> Column:
    """Member ``key``, attached by :func:`attach_parsed`, as text: strings as they are, JSON null
    (or no such member) as NULL, anything else as its JSON text in the body (:func:`sent_text`)."""
    value = F.col(prefix + key)
    return (F.when(value.isNull() | F.is_variant_null(value), F.lit(None).cast("string"))
            .when(is_string(value), F.try_variant_get(value, "$", "string"))
            .otherwise(sent_text(F.col(body), key)))


def attach_parsed(df, body: str = "body", keys=(), prefix: str = "_m_"):
    """Parse each body once: adds ``_val`` (the single JSON value), ``_kind``, ``_obj``
    (the value when it is an object) and one variant column per member in ``keys``.

    The columns are produced by a one-row ``inline`` generator. Filters on anything
    derived from them stay above it, so the optimizer never copies the parse into a
    pushed-down filter, and every body is parsed exactly once.
    """
    b = F.col(body)
    val = json_value(b)
    kind = (F.when(b.isNull(), F.lit("absent")).when(val.isNull(), F.lit("malformed"))
            .when(is_object_text(b), F.lit("object")).otherwise(F.lit("not_object")))
    obj = F.when(val.isNotNull() & is_object_text(b), val)
    parsed = [val.alias("_val"), kind.alias("_kind"), obj.alias("_obj")]
    out = df.select("*", F.inline(F.array(F.struct(*parsed))))
    if keys:
        members = [field(F.col("_obj"), k).alias(prefix + k) for k in keys]
        out = out.select("*", F.inline(F.array(F.struct(*members))))
    return out


def member_text_or(key: str, default: str | None) -> Column:
    """Like ``dict.get(key, default)``: the default only when the key is absent, else :func:`member_text`."""
    return F.when(F.col("_m_" + key).isNull(), F.lit(default)).otherwise(member_text(key))


def string_of(value: Column) -> Column:
    """The member when it is a JSON string, else NULL."""
    return F.when(is_string(value), F.try_variant_get(value, "$", "string"))


def number_of(value: Column) -> Column:
    """The member as a double when it is a JSON number, else NULL."""
    return F.when(is_number(value), F.try_variant_get(value, "$", "double"))


def key_count(body: Column) -> Column:
    """Number of top-level keys of a valid object body."""
    return F.size(F.json_object_keys(body))
