"""Decoding of raw topic payloads into typed ad events.

A payload is valid when it is UTF-8 text holding one JSON object whose
``uid`` and ``eventType`` are JSON strings and whose ``timestamp`` is a JSON
integer (no fraction, no exponent) in the 32-bit range of whole seconds.

The payload schema is explicit.  Its fields are parsed as VARIANT so that the
JSON type of each field stays visible: ``"5"`` (a string), ``5.0`` (a decimal)
and ``5e0`` (a double) are all rejected as timestamps, while ``5`` is kept.
Only the five named fields are materialised; extra fields such as user agents
or nested context objects are skipped by the parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field names of the wire format.
PAYLOAD_FIELDS = ("uid", "eventType", "timestamp", "ip", "impressionId")
PAYLOAD_SCHEMA = "array<struct<" + ", ".join(f"{name}: variant" for name in PAYLOAD_FIELDS) + ">>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Range of whole-second timestamps accepted (a signed 32-bit integer).
TS_MIN = -2147483648
TS_MAX = 2147483647

# Reject reasons, in the order in which they are tested.
REASONS = ("empty", "not_utf8", "not_json", "bad_field", "bad_timestamp")


def parse_payload(value: Column) -> Column:
    """Parse a binary payload into a struct of VARIANT fields, or null if it isn't one JSON object.

    The JSON reader stops after the first value and would ignore what follows it.  So the payload is
    read as the first element of an array whose second element repeats the payload's hash: only if
    the payload is exactly one object does the array have two elements with the hash in the second.
    """
    text = value.cast("string")
    mark = F.xxhash64(text).cast("string")
    both = F.from_json(F.concat(F.lit("["), text, F.lit(',{"uid":"'), mark, F.lit('"}]')), PAYLOAD_SCHEMA, STRICT_JSON)
    found = F.transform(F.array(both), lambda x: F.when((F.size(x) == 2) & (F.try_variant_get(x[1]["uid"], "$", "string") == mark), x[0]))
    return found[0]


def with_decoded(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the reject ``reason`` and the event fields of each payload.

    ``reason`` is null for a valid payload; the event fields are only
    meaningful then.

    The parsed payload and the fields that decide on ``reason`` are produced
    by one-element generators.  A filter on ``reason`` downstream can then not
    be pushed below them, which would otherwise copy the JSON parse and the
    casts of these fields into the filter condition once per reference.
    """
    value = F.col(value_col)
    parsed_name, decisive_name = "__payload", "__decisive"
    staged = df.withColumn(parsed_name, F.explode(F.array(parse_payload(value))))
    parsed = F.col(parsed_name)

    def typed(name: str, json_type: str, to: str) -> Column:
        field = parsed.getField(name)
        return F.when(F.schema_of_variant(field) == json_type, F.try_variant_get(field, "$", to))

    decisive = F.struct(
        typed("uid", "STRING", "string").alias("uid"),
        typed("eventType", "STRING", "string").alias("event_type"),
        typed("timestamp", "BIGINT", "bigint").alias("ts"),
    )
    staged = staged.withColumn(decisive_name, F.explode(F.array(decisive)))
    uid, event_type, ts = (F.col(decisive_name).getField(name) for name in ("uid", "event_type", "ts"))
    reason = (
        F.when(value.isNull() | (F.length(value) == 0), F.lit("empty"))
        .when(~F.is_valid_utf8(value.cast("string")), F.lit("not_utf8"))
        .when(parsed.isNull(), F.lit("not_json"))
        .when(uid.isNull() | event_type.isNull(), F.lit("bad_field"))
        .when(~F.coalesce(ts.between(TS_MIN, TS_MAX), F.lit(False)), F.lit("bad_timestamp"))
    )
    ok = reason.isNull()
    return staged.withColumns(
        {
            "reason": reason,
            "uid": F.when(ok, uid),
            "event_type": F.when(ok, event_type),
            "ts": F.when(ok, ts),
            "ip": F.when(ok, typed("ip", "STRING", "string")),
            "impression_id": F.when(ok, typed("impressionId", "STRING", "string")),
        }
    ).drop(parsed_name, decisive_name)
