"""From landed messages to typed trades: parse, flatten, normalise, type, and keep rejects aside.

Two message shapes arrive:

* trade messages on the trades topic, one flat JSON object per trade
  (``date, exchange, tradeId, instance, price, size, side, type``);
* raw exchange frames, ``{"arg": {"channel", "instId"}, "data": [{ts, tradeId, instId, px, sz,
  side}, ...]}`` with every element field as text.

Every value is parsed once with ``from_json``.  Objects are parsed as maps so that an absent key and
an explicit JSON null stay different (defaults apply to absent keys only).  Nothing here leaves the
JVM; all transforms work on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeloom.functions import (epoch_text_to_date_text, field_or_default, integer_text_to_long,
                                 decimal_text_fits, is_decimal_text, parse_trade_date,
                                 with_truncated_decimals)
from tradeloom.sources import RECORD_KEY, TRADE_COLUMNS

TRADE_FIELDS = ["date", "exchange", "tradeId", "instance", "price", "size", "side", "type"]
TEXT_FIELDS = ["exchange", "instance", "side", "type"]
EXCHANGE = "OKX"
TRADE_TYPE = "trade"
DEFAULT_SIDE = "buy"
DEFAULT_TICK_INSTRUMENT = "BTC-USDT"
TRADES_CHANNEL = "trades"

JSON_OBJECT = T.MapType(T.StringType(), T.StringType())
FRAME_SCHEMA = T.StructType([
    T.StructField("arg", T.StructType([T.StructField("channel", T.StringType()),
                                       T.StructField("instId", T.StringType())])),
    T.StructField("data", T.ArrayType(JSON_OBJECT)),
    T.StructField("_corrupt", T.StringType()),
])

TRADE_MESSAGE_COLUMNS = ["topic", "partition", "offset", "position", "date", "exchange", "tradeId",
                         "instance", "price", "size", "side", "type"]
TICK_MESSAGE_COLUMNS = ["topic", "partition", "offset", "position", "ts", "exchange", "instId", "px",
                        "sz", "side", "type"]


def json_object(value: Column | str) -> Column:
    """A JSON object's top level as map<string,string> (nested values as JSON text); null when the
    text is not a JSON object."""
    return F.from_json(value, JSON_OBJECT)


def is_whole_json(value: Column | str) -> Column:
    """True when the text is one JSON value of any shape with nothing after it, else false.

    The parser stops at the end of a value, whatever follows.  So the text is put into a list, which must hold one value, and
    into an object: what follows a value would have to fit both.  Text in single quotes, which these functions also take, is
    left to the stricter variant parser."""
    text = F.col(value) if isinstance(value, str) else value
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    alone = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    quoted = ~F.contains(text, F.lit("'")) | F.try_parse_json(text).isNotNull()
    return F.coalesce(one & alone & quoted, F.lit(False))


def json_kind(variant: Column | str, key: str) -> Column:
    """The type of an object's field: STRING, BIGINT, DECIMAL(..), DOUBLE, BOOLEAN, ...; VOID for a JSON
    null and null for an absent field."""
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{key}", "variant"))


def with_parsed_object(records: DataFrame) -> DataFrame:
    """Add ``_m`` (the top level as ``json_object``) and ``_v`` (the same as a variant, which knows JSON types);
    both are null unless the value is one whole JSON object.

    The parse is the single element of an exploded array: filters on what follows then stay above it, where
    a plain projection would have them parse the text again for every field they look at."""
    whole = is_whole_json("value")
    parsed = F.struct(F.when(whole, json_object("value")).alias("m"), F.when(whole, F.try_parse_json("value")).alias("v"))
    return records.select("*", F.explode(F.array(parsed)).alias("_parse")).select(
        *records.columns, F.col("_parse.m").alias("_m"), F.col("_parse.v").alias("_v"))


# --- Trade messages -> typed trades ----------------------------------------------------------------

def type_trade_messages(records: DataFrame, price_scale: int = 4, size_scale: int = 16) -> DataFrame:
    """Type landed trade messages.  Adds the eight typed trade columns and ``reason``:

    * ``not_json``: the value is not one JSON object (null included);
    * ``missing_field``: one of the eight fields is absent or null (tick-shaped messages land here);
    * ``bad_value``: a time that is not 'yyyy-MM-dd HH:mm:ss' / 'yyyy-MM-ddTHH:mm:ss[Z]', a trade id
      that is not an integer, a price or size that is not a decimal number (exponent form allowed)
      or does not fit, or an exchange, instance, side or type that is not text;
    * null: accepted.  Price and size are cut toward zero to 4 and 16 places."""
    fields = with_parsed_object(records).select(
        "*", *[F.col("_m")[f].alias(f"_f_{f}") for f in TRADE_FIELDS],
        *[json_kind("_v", f).alias(f"_k_{f}") for f in TEXT_FIELDS])
    all_present = F.lit(True)
    for f in TRADE_FIELDS:
        all_present = all_present & F.col(f"_f_{f}").isNotNull()
    typed = with_truncated_decimals(fields.select(
        "*",
        parse_trade_date("_f_date").alias("_date"),
        integer_text_to_long("_f_tradeId").alias("_trade_id")),
        {"_price": ("_f_price", 18, price_scale), "_size": ("_f_size", 38, size_scale)})
    # The verdict uses text checks only, so filters on it never re-run the decimal parse.
    good = (F.col("_date").isNotNull() & F.col("_trade_id").isNotNull()
            & _decimal_ok("_f_price", 18, price_scale) & _decimal_ok("_f_size", 38, size_scale))
    for f in TEXT_FIELDS:
        good = good & (F.col(f"_k_{f}") == "STRING")
    reason = (F.when(F.col("_m").isNull(), F.lit("not_json"))
              .when(~all_present, F.lit("missing_field"))
              .when(~F.coalesce(good, F.lit(False)), F.lit("bad_value")))
    return typed.select(
        *records.columns,
        F.col("_date").alias("date"), F.col("_f_exchange").alias("exchange"),
        F.col("_trade_id").alias("tradeId"), F.col("_f_instance").alias("instance"),
        F.col("_price").alias("price"), F.col("_size").alias("size"),
        F.col("_f_side").alias("side"), F.col("_f_type").alias("type"), reason.alias("reason"))


def _decimal_ok(text: str, precision: int, scale: int) -> Column:
    return is_decimal_text(text) & decimal_text_fits(text, precision, scale)


def accepted_trades(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason").isNull())


def rejected_records(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("reason").isNotNull())


def distinct_typed_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type each distinct record once: (accepted rows with their record key, rejects).

    Landed copies of a record are whole-row equal, so a distinct over the typed projection is exact;
    the accepted side is de-duplicated without the raw value text, which keeps that shuffle small."""
    typed = type_trade_messages(records)
    accepted = accepted_trades(typed).select(*RECORD_KEY, "timestamp", *TRADE_COLUMNS).distinct()
    rejects = rejected_records(typed).select(*RECORD_KEY, "timestamp", "value", "reason").distinct()
    return accepted, rejects


# --- Exchange frames -> trade messages and ticks ---------------------------------------------------

def parse_frames(records: DataFrame) -> DataFrame:
    """Parse raw frames.  Adds ``_frame`` (arg, data) and ``_parsed`` (false for text that is not JSON:
    'pong', cut-off frames, null; true for JSON of any other shape, which then has no data)."""
    frame = F.from_json("value", FRAME_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt"})
    out = records.withColumn("_frame", frame)
    return out.withColumn("_parsed", is_whole_json("value"))


def subscribed_trade_elements(frames: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One row per data element of parsed trades-channel frames whose instrument is subscribed, with
    its 0-based ``position`` and the element as ``_e`` (map).  Frames without data yield nothing."""
    ids = (subscriptions.where(F.col("channel") == TRADES_CHANNEL)
           .select(F.col("inst_id").alias("_sub_inst")).distinct())
    trade_frames = frames.where(F.col("_parsed") & (F.col("_frame.arg.channel") == TRADES_CHANNEL))
    joined = trade_frames.join(ids, F.col("_frame.arg.instId") == F.col("_sub_inst"), "left_semi")
    return joined.select("*", F.posexplode("_frame.data").alias("position", "_e"))


def trade_messages(elements: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Frame elements as trade messages: instId/px/sz renamed to instance/price/size (text kept),
    the epoch ``ts`` as whole-second UTC text, integer trade ids, ``side`` defaulting to 'buy' only
    when absent, and the exchange and type constants."""
    e = F.col("_e")
    return elements.select(
        *RECORD_KEY, "position",
        epoch_text_to_date_text(e["ts"]).alias("date"),
        F.lit(EXCHANGE).alias("exchange"),
        integer_text_to_long(e["tradeId"]).alias("tradeId"),
        e["instId"].alias("instance"), e["px"].alias("price"), e["sz"].alias("size"),
        field_or_default(e, "side", F.lit(DEFAULT_SIDE)).alias("side"),
        F.lit(TRADE_TYPE).alias("type"), *keep)


def tick_messages(elements: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Frame elements as numeric ticks, with a ``_bad`` flag for elements that cannot be typed.

    Absent fields take defaults (ts: the record time in epoch ms, px/sz: 0.0, instId: 'BTC-USDT',
    side: 'buy'); a present ts that is not integer text, or a present px/sz that is not a number,
    marks the element bad."""
    e = F.col("_e")
    has = {k: F.map_contains_key(e, F.lit(k)) for k in ("ts", "px", "sz")}
    ts_val, px_val, sz_val = integer_text_to_long(e["ts"]), e["px"].try_cast("double"), e["sz"].try_cast("double")
    bad = ((has["ts"] & ts_val.isNull()) | (has["px"] & px_val.isNull()) | (has["sz"] & sz_val.isNull()))
    return elements.select(
        *RECORD_KEY, "position",
        F.when(has["ts"], ts_val).otherwise(F.unix_millis("timestamp")).alias("ts"),
        F.lit(EXCHANGE).alias("exchange"),
        field_or_default(e, "instId", F.lit(DEFAULT_TICK_INSTRUMENT)).alias("instId"),
        F.when(has["px"], px_val).otherwise(F.lit(0.0)).alias("px"),
        F.when(has["sz"], sz_val).otherwise(F.lit(0.0)).alias("sz"),
        field_or_default(e, "side", F.lit(DEFAULT_SIDE)).alias("side"),
        F.lit(TRADE_TYPE).alias("type"),
        bad.alias("_bad"), *keep)


def type_trade_message_rows(messages: DataFrame, price_scale: int = 4, size_scale: int = 16) -> DataFrame:
    """Type published trade messages (text fields) into trades: adds ``_date``, ``_price``,
    ``_size`` and ``_ok`` (every field present and price and size decimal numbers)."""
    typed = with_truncated_decimals(messages, {"_price": ("price", 18, price_scale),
                                               "_size": ("size", 38, size_scale)})
    ok = (F.col("date").isNotNull() & F.col("tradeId").isNotNull() & F.col("instance").isNotNull()
          & F.col("side").isNotNull() & _decimal_ok("price", 18, price_scale) & _decimal_ok("size", 38, size_scale))
    return typed.select("*", parse_trade_date("date").alias("_date"), F.coalesce(ok, F.lit(False)).alias("_ok"))


def typed_trades(typed: DataFrame) -> DataFrame:
    """The trades among typed messages."""
    return typed.where("_ok").select(F.col("_date").alias("date"), "exchange", "tradeId", "instance", F.col("_price").alias("price"),
                                     F.col("_size").alias("size"), "side", "type")


def unparsed_records(frames: DataFrame) -> DataFrame:
    """Records that are not JSON, as rejects."""
    return frames.where(~F.col("_parsed")).select(
        *RECORD_KEY, F.lit(None).cast("int").alias("position"), "value", F.lit("not_json").alias("reason"))


def bad_trade_message(messages: DataFrame) -> Column:
    """A published trade message that cannot become a trade: a null field or non-decimal price/size."""
    return (F.col("date").isNull() | F.col("tradeId").isNull() | F.col("instance").isNull()
            | F.col("price").isNull() | F.col("size").isNull() | F.col("side").isNull()
            | ~is_decimal_text("price") | ~is_decimal_text("size"))
