"""Click-message decoding: JSON values to typed click events, with reject reasons.

Values are parsed once into Spark's VARIANT type, so each field's JSON type
can be checked exactly (a uid must be a JSON string; a count must be a
number or a numeric string) without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Variant type names of JSON numbers, as schema_of_variant reports them.
_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

# Epoch milliseconds of the years 1 to 9999; other event times (a clock in
# nanoseconds, say) count as missing, so that none can stop a job.
TIMESTAMP_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)

# Stands after the message in an array, to tell whether anything follows the JSON value.
_END = "~end~"

REJECT_REASONS = ("null_value", "bad_json", "no_uid", "no_count", "bad_count")


def _type_of(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _whole(dec: Column) -> Column:
    """Truncate a decimal toward zero to a long; NULL when it does not fit."""
    return dec.try_cast("bigint")


def _fields_of(v: Column, value: Column) -> Column:
    """Decoded fields and reject reason of one parsed message ``v`` (raw text ``value``)."""
    kind = F.schema_of_variant(v)
    uid_t = _type_of(v, "$.uid")
    cnt_t = _type_of(v, "$.click_count")
    et_t = _type_of(v, "$.event_time")
    os_t = _type_of(v, "$.os_type")
    number = F.try_variant_get(v, "$.click_count", "decimal(38,18)")
    from_number = F.when(cnt_t.rlike(_NUMERIC_TYPE), _whole(number))
    from_text = F.when(cnt_t == "STRING", _whole(F.regexp_replace(
        F.try_variant_get(v, "$.click_count", "string"), r"(\.[0-9]{18})[0-9]+", "$1").try_cast("decimal(38,18)")))
    count = F.coalesce(from_number, from_text)
    reason = (F.when(value.isNull(), "null_value")
              .when(v.isNull() | ~kind.startswith("OBJECT"), "bad_json")
              .when(uid_t.isNull() | (uid_t != "STRING"), "no_uid")
              .when(cnt_t.isNull() | (cnt_t == "VOID"), "no_count")
              .when(count.isNull(), "bad_count"))
    event_time = F.when(et_t.rlike(_NUMERIC_TYPE),
                        _whole(F.try_variant_get(v, "$.event_time", "decimal(38,18)")))
    event_time = F.when(event_time.between(*TIMESTAMP_MILLIS), event_time)
    os_type = F.when(os_t == "STRING", F.try_variant_get(v, "$.os_type", "string"))
    return F.struct(F.try_variant_get(v, "$.uid", "string").alias("uid"), count.alias("click_count"),
                    event_time.alias("event_time"), os_type.alias("os_type"), reason.alias("reason"))


def _decoded_array(value: Column) -> Column:
    """A one-element array holding the decoded struct of ``value``.

    The JSON is parsed once and bound to a lambda variable, so each field
    check reads the parsed value instead of parsing again.
    """
    pair = F.array(F.try_parse_json(F.concat(F.lit("["), value, F.lit(f',"{_END}"]'))))
    alone = F.transform(pair, lambda p: F.when(F.try_variant_get(p, "$[1]", "string") == _END,
                                               F.variant_get(p, "$[0]", "variant")))
    return F.transform(alone, lambda v: _fields_of(v, value))


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("offset", "topic", "timestamp")) -> DataFrame:
    """Add decoded click fields and ``reason`` to raw messages (``value`` string).

    The decoded fields come out of a generator, which filters on them
    cannot be pushed below, so each message is parsed exactly once however
    the result is filtered downstream.
    """
    return messages.select(*keep, "value", F.inline(_decoded_array(F.col("value"))))


def accepted(decoded: DataFrame) -> DataFrame:
    """Messages that decode to a click event."""
    return decoded.where(F.col("reason").isNull())


def rejected(decoded: DataFrame) -> DataFrame:
    """Messages that cannot be counted, with their reason."""
    return decoded.where(F.col("reason").isNotNull())


def encode_clicks(events: DataFrame) -> DataFrame:
    """One JSON object per event with uid, event_time, os_type and click_count.

    NULL fields are left out of the object, which a decoder reads back as
    NULL.
    """
    return events.select(F.to_json(F.struct("uid", "event_time", "os_type", "click_count")).alias("value"))


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, truncated."""
    return F.unix_millis(ts.cast("timestamp"))


def utc_day(ms: Column) -> Column:
    """UTC calendar date ``yyyy-MM-dd`` of epoch milliseconds, independent of session time zone."""
    return F.date_from_unix_date(F.floor(ms / 86_400_000).cast("int")).cast("string")


def floor_millis(ms: Column, unit_ms: int) -> Column:
    """Epoch milliseconds floored to a multiple of ``unit_ms``, as a timestamp."""
    return F.timestamp_millis((F.floor(ms / unit_ms) * unit_ms).cast("bigint"))
