"""Scalar Column expressions shared by the jobs.

Everything here builds native Spark expressions, so it stays inside whole-stage code generation and
works the same on batch and streaming DataFrames.  Times are handled as epoch numbers wherever
possible, which keeps the results independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Epoch values above this are milliseconds, otherwise seconds (exchange feeds mix both).
MILLIS_THRESHOLD = 10**12

# Seconds since the epoch of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC: the years a formatted
# trade time may carry.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

# Plain decimal text, and decimal text in exponent form such as 1.634e+01.
PLAIN_DECIMAL = r"^([+-]?)([0-9]*)(?:\.([0-9]*))?\z"
EXPONENT_DECIMAL = r"^([+-]?)(?=\.?[0-9])([0-9]*)(?:\.([0-9]*))?[eE]([+-]?[0-9]+)\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# The two text forms of a trade time: 'yyyy-MM-dd HH:mm:ss' and 'yyyy-MM-ddTHH:mm:ss' with optional 'Z'.
TRADE_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?\z"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even_2(x: Column | str) -> Column:
    """Round a double to 2 places the way float SQL rounding does: x*100 to the nearest integer, ties
    to even, then /100.  Spark's round/bround work on the decimal expansion and differ on 1.015.
    Adding 0.0 turns -0.0 into 0.0."""
    return F.rint(col_(x) * F.lit(100.0)) / F.lit(100.0) + F.lit(0.0)


def truncated_pct_change(new: Column | str, old: Column | str) -> Column:
    """(new - old) / old * 100 truncated toward zero to 2 places, as a double; null when old is 0.

    Computed exactly in decimals: SQL ``div`` is integral division and truncates toward zero."""
    new, old = col_(new), col_(old)
    divisor = F.when(old != 0, old)
    hundredths = F.call_function("div", (new - old) * F.lit(10000), divisor)
    return hundredths.cast("double") / F.lit(100.0) + F.lit(0.0)


def epoch_to_millis(ts: Column | str) -> Column:
    """Epoch seconds or milliseconds to milliseconds: values below 10^12 are taken as seconds.

    Null for seconds so far back that milliseconds would not fit a long."""
    ts = col_(ts)
    return F.when(ts >= F.lit(MILLIS_THRESHOLD), ts).when(ts > F.lit(-2**52), ts * F.lit(1000))


def integer_text_to_long(text: Column | str) -> Column:
    """Integer text to a long; null for anything else ('12.5', '1e3', 'x', overflow)."""
    text = col_(text)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("long"))


def epoch_text_to_date_text(ts_text: Column | str) -> Column:
    """Exchange epoch text to a whole-second UTC time 'yyyy-MM-dd HH:mm:ss'.

    Milliseconds when above 10^12, otherwise seconds; null when the text is not an integer or the
    time falls outside the years 1 to 9999."""
    ts = integer_text_to_long(ts_text)
    seconds = F.when(ts > F.lit(MILLIS_THRESHOLD), F.floor(ts / F.lit(1000))).otherwise(ts)
    in_range = (seconds >= F.lit(MIN_EPOCH_SECONDS)) & (seconds <= F.lit(MAX_EPOCH_SECONDS))
    return F.when(in_range, F.date_format(F.timestamp_seconds(seconds), "yyyy-MM-dd HH:mm:ss"))


def parse_trade_date(text: Column | str) -> Column:
    """Trade time text ('yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss[Z]') to a UTC timestamp.

    The zone is fixed by appending an explicit UTC offset, so the session zone does not matter."""
    text = col_(text)
    normalized = F.concat(F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", ""), F.lit("+00:00"))
    return F.when(text.rlike(TRADE_DATE_TEXT),
                  F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def is_decimal_text(text: Column | str) -> Column:
    """True when the text is a decimal number, plain ('16.34') or in exponent form ('1.634e+01')."""
    t = F.trim(col_(text))
    return (t.rlike(PLAIN_DECIMAL) & t.rlike("[0-9]")) | t.rlike(EXPONENT_DECIMAL)


def decimal_text_fits(text: Column | str, precision: int, scale: int) -> Column:
    """True when decimal text cut to ``scale`` places fits decimal(precision, scale), i.e. has at most
    precision - scale integer digits.  Plain text is checked by counting digits; exponent forms by
    magnitude.  Cheap on purpose: filters on it can be evaluated early without the full parse."""
    t = F.trim(col_(text))
    int_digits = F.length(F.regexp_extract(t, r"^[+-]?0*([0-9]*)", 1))
    limit = precision - scale
    return F.when(t.rlike(EXPONENT_DECIMAL), F.abs(t.try_cast("double")) < F.lit(float(10 ** limit))) \
        .otherwise(int_digits <= F.lit(limit))


def _bounded_exponent(text: Column) -> Column:
    """The exponent of decimal text in exponent form, held to what can still matter.

    Past the text's length plus the widest decimal type, every digit is shifted out of the result (a
    zero stays zero, a small number is cut to zero, a large one does not fit), so a larger exponent
    changes nothing."""
    exponent = F.substring_index(F.lower(text), "e", -1)
    far = F.length(text) + F.lit(80)
    value = F.coalesce(exponent.try_cast("long"), F.when(exponent.startswith("-"), -far).otherwise(far))
    return F.greatest(-far, F.least(far, value)).cast("int")


def with_truncated_decimals(df: DataFrame, specs: dict[str, tuple[Column | str, int, int]]) -> DataFrame:
    """Add decimal columns cut toward zero from decimal text: ``{out: (text, precision, scale)}``.

    Surplus fractional digits are cut from the text before the cast, because a cast would round
    them; exponent forms are first shifted into plain digits by string work, so nothing is ever
    rounded.  A value that is not a decimal number, or does not fit, becomes null.  The steps are
    separate projections so that each intermediate is computed once per row."""
    steps: list[list[Column]] = [[] for _ in range(7)]
    temp: list[str] = []
    for out, (text, precision, scale) in specs.items():
        p = f"_{out}_dec_"
        t, exp_form, plain_form = p + "t", p + "exp_form", p + "plain_form"
        mant, exp, neg, m = p + "mant", p + "exp", p + "neg", p + "m"
        int_, frac, digits, point = p + "int", p + "frac", p + "digits", p + "point"
        new_int, new_frac = p + "new_int", p + "new_frac"
        temp += [t, exp_form, plain_form, mant, exp, neg, m, int_, frac, digits, point, new_int, new_frac]
        steps[0] += [F.trim(col_(text)).alias(t)]
        steps[1] += [F.col(t).rlike(EXPONENT_DECIMAL).alias(exp_form),
                     (F.col(t).rlike(PLAIN_DECIMAL) & F.col(t).rlike("[0-9]")).alias(plain_form)]
        steps[2] += [F.when(F.col(exp_form), F.substring_index(F.lower(F.col(t)), "e", 1))
                     .otherwise(F.col(t)).alias(mant),
                     F.when(F.col(exp_form), _bounded_exponent(F.col(t))).otherwise(F.lit(0)).alias(exp)]
        steps[3] += [F.col(mant).startswith("-").alias(neg),
                     F.regexp_replace(F.col(mant), "^[+-]", "").alias(m)]
        steps[4] += [F.substring_index(F.col(m), ".", 1).alias(int_),
                     F.when(F.col(m).contains("."), F.substring_index(F.col(m), ".", -1))
                     .otherwise(F.lit("")).alias(frac)]
        steps[5] += [F.concat(F.col(int_), F.col(frac)).alias(digits),
                     (F.length(F.col(int_)) + F.col(exp)).alias(point)]
        n, pt = F.length(F.col(digits)), F.col(point)
        steps[6] += [
            F.when(pt <= 0, F.lit(""))
            .when(pt >= n, F.concat(F.col(digits), F.repeat(F.lit("0"), pt - n)))
            .otherwise(F.substr(F.col(digits), F.lit(1), pt)).alias(new_int),
            F.when(pt <= 0, F.concat(F.repeat(F.lit("0"), -pt), F.col(digits)))
            .when(pt >= n, F.lit(""))
            .otherwise(F.substr(F.col(digits), pt + F.lit(1))).alias(new_frac)]
    for step in steps:
        df = df.select("*", *step)
    finals = []
    for out, (text, precision, scale) in specs.items():
        p = f"_{out}_dec_"
        valid = F.col(p + "plain_form") | F.col(p + "exp_form")
        whole = F.when(F.col(p + "new_int") == "", F.lit("0")).otherwise(F.col(p + "new_int"))
        cut = F.concat(F.when(F.col(p + "neg"), F.lit("-")).otherwise(F.lit("")), whole, F.lit("."),
                       F.rpad(F.substring(F.col(p + "new_frac"), 1, scale), scale, "0"))
        finals.append(F.when(valid, cut.try_cast(f"decimal({precision},{scale})")).alias(out))
    return df.select("*", *finals).drop(*temp)


def round_to_tick(px: Column | str, step: float = 0.1) -> Column:
    """Snap a price to a grid of ``step`` in binary floating point: k * step with k = px / step rounded
    half to even, as Python's round() does (0.35 -> 0.30000000000000004)."""
    return F.rint(col_(px) / F.lit(step)) * F.lit(step)


def bucket_start_seconds(ts: Column | str, seconds: int) -> Column:
    """Floor a timestamp to an epoch-aligned bucket of ``seconds`` (UTC), as a timestamp."""
    micros = F.unix_micros(col_(ts))
    width = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(ts)) / F.lit(86400)).cast("int"))


def epoch_millis(ts: Column | str) -> Column:
    """A timestamp as whole epoch milliseconds (floored)."""
    return F.unix_millis(col_(ts))


def archive_object_name(prefix: str, ts: Column | str) -> Column:
    """'<prefix>api_data_<yyyyMMdd_HHmmss_ffffff>.json' with the UTC time to microseconds."""
    return F.concat(F.lit(f"{prefix}api_data_"), F.date_format(col_(ts), "yyyyMMdd_HHmmss_SSSSSS"),
                    F.lit(".json"))


def field_or_default(m: Column | str, key: str, default: Column) -> Column:
    """Value of ``key`` in a parsed JSON object, or ``default`` when the key is absent.

    An explicit JSON null stays null: only absence triggers the default."""
    m = col_(m)
    return F.when(F.map_contains_key(m, F.lit(key)), m[key]).otherwise(default)


def exact_order_key(ts: Column | str, tie: Column | str) -> Column:
    """One decimal(38,0) sort key for (timestamp, long tie-breaker).

    epoch microseconds * 10^20 + tie orders exactly like the pair, since |tie| < 10^19.  A decimal
    key keeps min_by/max_by on a hash aggregate, where a struct key would force a sort aggregate."""
    micros = F.unix_micros(col_(ts)).cast("decimal(38,0)")
    shift = F.lit(str(10**20)).cast("decimal(38,0)")
    return (micros * shift + col_(tie).cast("decimal(38,0)")).cast("decimal(38,0)")
