"""Decoding JSON message values into typed columns.

``from_json`` reads the wanted keys in one pass, each as a VARIANT, so that a value
of the wrong JSON type is null and never converted. A message counts as an object only
if its whole text is one JSON object; repeated keys are accepted, the last one holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnwatch.functions.core import event_time
from txnwatch.schemas import BLOCKED_FIELDS, RISK_FIELDS, TRANSACTION_COLUMNS, TRANSACTION_FIELDS

PARSED = "_json"
_NUMERIC = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

# Outcome of decoding one message value.
OK, NULL, EMPTY, JSON_NULL, MALFORMED, NOT_OBJECT = "ok", "null", "empty", "json_null", "malformed", "not_object"


def parsed(value: Column | str = "msg_value") -> Column:
    """The value parsed as JSON into a VARIANT; null when it is not valid JSON."""
    v = F.col(value) if isinstance(value, str) else value
    return F.try_parse_json(v)


def is_object(value: Column | str = "msg_value") -> Column:
    """True when the whole value is one JSON object."""
    v = F.col(value) if isinstance(value, str) else value
    # Inside brackets, text after the object breaks the array or adds an element.
    items = F.try_parse_json(F.concat(F.lit("["), v, F.lit("]")))
    first = F.schema_of_variant(F.variant_get(items, "$[0]", "variant"))
    alone = F.variant_get(items, "$[1]", "variant").isNull()
    return F.coalesce(first.startswith("OBJECT") & alone & v.rlike(r"\}\s*\z"), F.lit(False))


def outcome(value: str = "msg_value") -> Column:
    """One of ok, null, empty, json_null, malformed, not_object for each message.

    JSON null and other JSON that is no object are told from broken text by a parse of
    the same kind as for objects.
    """
    v = F.col(value)
    items = F.try_parse_json(F.concat(F.lit("["), v, F.lit("]")))
    p = F.when(F.variant_get(items, "$[1]", "variant").isNull(), F.variant_get(items, "$[0]", "variant"))
    return (
        F.when(v.isNull(), F.lit(NULL))
        .when(v.rlike(r"^\s*$"), F.lit(EMPTY))
        .when(is_object(v), F.lit(OK))
        .when(p.isNull(), F.lit(MALFORMED))
        .when(F.schema_of_variant(p) == "VOID", F.lit(JSON_NULL))
        .otherwise(F.lit(NOT_OBJECT))
    )


def with_parsed(messages: DataFrame, value: str = "msg_value") -> DataFrame:
    """Adds the parsed VARIANT and the decode outcome of each message."""
    accept_repeated_keys(messages.sparkSession)
    return messages.withColumn(PARSED, parsed(value)).withColumn("_outcome", outcome(value))


def accept_repeated_keys(spark: SparkSession) -> None:
    """JSON objects may repeat a key."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def wire_schema(fields: list[tuple[str, str, T.DataType]]) -> T.StructType:
    """The struct of wire names that ``from_json`` reads, each value with its JSON type."""
    return T.StructType([T.StructField(w, T.VariantType()) for _, w, _ in fields])


def wire_values(fields: list[tuple[str, str, T.DataType]], value: str = "msg_value") -> Column:
    """The message's fields as a struct of wire names, all VARIANT; see :func:`typed_value`."""
    return F.from_json(F.col(value), wire_schema(fields))


def _decoded(messages: DataFrame, fields: list[tuple[str, str, T.DataType]], value: str = "msg_value") -> DataFrame:
    """Object messages only, with the typed struct ``_v`` and the key list ``_keys``."""
    accept_repeated_keys(messages.sparkSession)
    return (messages.where(is_object(value)).withColumn("_keys", F.json_object_keys(value))
            .withColumn("_v", wire_values(fields, value)))


def _value_or_default(wire: str, dtype: T.DataType, default) -> Column:
    # Absent key: the default; present key: its value, null when JSON null or mistyped.
    return F.when(F.array_contains(F.col("_keys"), wire), typed_value(F.col("_v")[wire], dtype)).otherwise(F.lit(default).cast(dtype))


def _path(key: str) -> str:
    return "$['" + key.replace("'", "\\'") + "']"


def field(key: str, j: str = PARSED) -> Column:
    """The raw VARIANT of one key: SQL NULL if absent, a variant null if JSON null."""
    return F.variant_get(F.col(j), _path(key), "variant")


def present(key: str, j: str = PARSED) -> Column:
    """True when the key is in the object, even with a JSON null."""
    return field(key, j).isNotNull()


def typed(key: str, dtype: T.DataType, j: str = PARSED) -> Column:
    """The key's value as ``dtype``; see :func:`typed_value`."""
    return typed_value(field(key, j), dtype)


def typed_value(v: Column, dtype: T.DataType) -> Column:
    """A VARIANT value as ``dtype`` when its JSON type suits, else null.

    Strings must be JSON strings; doubles take any JSON number; longs take whole
    numbers; string arrays take arrays of strings.
    """
    kind = F.schema_of_variant(v)
    if isinstance(dtype, T.StringType):
        return F.when(kind == "STRING", F.variant_get(v, "$", "string"))
    if isinstance(dtype, T.DoubleType):
        return F.when(kind.rlike(_NUMERIC), F.variant_get(v, "$", "double"))
    if isinstance(dtype, T.LongType):
        d = F.try_variant_get(v, "$", "double")
        return F.when(kind.rlike(_NUMERIC) & (d == F.floor(d)), F.try_variant_get(v, "$", "bigint"))
    if isinstance(dtype, T.ArrayType):
        return F.when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.try_variant_get(v, "$", "array<string>"))
    raise TypeError(f"unsupported type {dtype}")


def decode_transactions(messages: DataFrame, keep: tuple[str, ...] = ("msg_seq",)) -> DataFrame:
    """Transaction messages to the 21 snake-case columns plus ``event_ts``.

    Keeps only values that are JSON objects; absent, null or mistyped fields are
    null; replays are kept. ``keep`` lists envelope columns to carry along.
    """
    d = _decoded(messages, TRANSACTION_FIELDS)
    wire, types = {n: w for n, w, _ in TRANSACTION_FIELDS}, {n: t for n, _, t in TRANSACTION_FIELDS}
    out = d.select(*[F.col(k) for k in keep], *[typed_value(F.col("_v")[wire[c]], types[c]).alias(c) for c in TRANSACTION_COLUMNS])
    return out.withColumn("event_ts", event_time("transaction_time"))


RISK_DEFAULTS = {"name": "Unknown", "account_number": "Unknown", "total_txns": 0,
                 "fraud_txns": 0, "avg_amount": 0.0, "risk_level": "Unknown"}
BLOCKED_DEFAULTS = {"name": "Unknown", "account_number": "Unknown", "amount": 0.0,
                    "transaction_id": "Unknown", "transaction_time": "Unknown", "reason": "Unknown"}


def decode_risk_documents(messages: DataFrame, keep: tuple[str, ...] = ("msg_seq",)) -> DataFrame:
    """Risk messages to risk rows; absent keys take 'Unknown', 0 or 0.0."""
    d = _decoded(messages, RISK_FIELDS)
    return d.select(*[F.col(k) for k in keep],
                    *[_value_or_default(w, t, RISK_DEFAULTS[n]).alias(n) for n, w, t in RISK_FIELDS])


def decode_blocked_documents(messages: DataFrame, keep: tuple[str, ...] = ("msg_seq",)) -> DataFrame:
    """Blocked messages to blocked rows; absent keys take 'Unknown' or 0.0."""
    d = _decoded(messages, BLOCKED_FIELDS)
    return d.select(*[F.col(k) for k in keep],
                    *[_value_or_default(w, t, BLOCKED_DEFAULTS[n]).alias(n) for n, w, t in BLOCKED_FIELDS])


def decode_fields(messages: DataFrame, fields: list[tuple[str, str, T.DataType]], keep: tuple[str, ...] = ()) -> DataFrame:
    """Object messages to the given snake-case columns; absent, null or mistyped
    fields are null."""
    d = _decoded(messages, fields)
    return d.select(*[F.col(k) for k in keep], *[typed_value(F.col("_v")[w], t).alias(n) for n, w, t in fields])


def rejected_messages(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """Messages that carry a value but no JSON object. Null, the empty text and exactly
    'null' are no values and are skipped."""
    p = messages.where("msg_value not in ('', 'null')").withColumn("_outcome", outcome("msg_value")).where(F.col("_outcome") != OK)
    cols = [F.col("msg_seq"), F.col("_outcome").alias("outcome"), F.col("msg_value").alias("raw_value")]
    if topic is not None:
        cols.insert(0, F.lit(topic).alias("topic"))
    return p.select(*cols)
