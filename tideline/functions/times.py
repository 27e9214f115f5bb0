"""Date and timestamp expressions that use UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Spark's casts also accept inputs such as '2025' or ' 2025-3-1 x', so validate the format first.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_PATTERN = r"(?:[01]\d|2[0-3])"
_RFC_3339_PATTERN = (
    rf"^{_DATE_PATTERN}[Tt]{_HOUR_PATTERN}:\d\d:\d\d(?:\.\d+)?(?:[Zz]|[+-]\d\d:\d\d)\z"
)
# The common format, which Spark casts correctly: no leap second and a UTC offset under 18 hours.
_CASTABLE_PATTERN = rf"^{_DATE_PATTERN}T{_HOUR_PATTERN}:[0-5]\d:[0-5]\d(?:\.\d+)?(?:Z|[+-](?:0\d|1[0-7]):[0-5]\d)\z"

# Basic or extended ISO 8601: a calendar, ordinal or week date, with optional time and UTC offset.
_ISO_8601_PATTERN = (
    r"^(?!0000)(\d{4})(-?)(?:(\d\d)\2(\d\d)|(\d{3})|W(\d\d)\2([1-7]))"
    rf"(?:[Tt ]({_HOUR_PATTERN}|24)(?:(:?)([0-5]\d)(?:\9([0-5]\d|60))?)?(?:[.,](\d+))?"
    rf"(?:[Zz]|([+-])({_HOUR_PATTERN})(?::?([0-5]\d))?)?)?\z"
)
_ISO_GROUPS = """
    year date_separator month day day_of_year week weekday
    hour clock_separator minute second fraction zone_sign zone_hour zone_minute
""".split()


def to_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_utc_timestamp_ntz(instant: Column | str) -> Column:
    """Convert `instant` to a TIMESTAMP_NTZ in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def utc_text(instant: Column | str) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss` in UTC, plus fractional seconds without trailing zeros."""
    return to_utc_timestamp_ntz(instant).cast("string")


def get_period_index(instant: Column | str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing `instant`, counted from the epoch."""
    micros = F.unix_micros(instant)
    return F.call_function(
        "div", micros - F.pmod(micros, period_micros), F.lit(period_micros)
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of `instant`."""
    return F.date_from_unix_date(get_period_index(instant, MICROS_PER_DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Truncate `instant` to the hour in UTC."""
    return F.timestamp_micros(
        get_period_index(instant, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def next_utc_midnight(instant: Column | str) -> Column:
    """Return the date of the first UTC midnight at or after `instant`."""
    return utc_date(F.timestamp_micros(F.unix_micros(instant) + (MICROS_PER_DAY - 1)))


def parse_date(text: str) -> Column:
    """Parse the column `text` as a `yyyy-MM-dd` date, returning null if it is invalid."""
    return F.expr(
        rf"try_cast(if(`{text}` RLIKE r'^{_DATE_PATTERN}\z', `{text}`, NULL) AS date)"
    )


def parse_iso_time(text: str) -> Column:
    """Parse the column `text` as an ISO 8601 timestamp truncated to microseconds; null if invalid.

    Values without an offset default to UTC. A leap second is valid only at the end of June or
    December (UTC) and maps to the next second. The common format takes a fast path of one regex
    match and one cast.
    """
    group_refs = "|".join(f"${i + 1}" for i in range(len(_ISO_GROUPS)))
    parts_sql = f"split(regexp_replace(`{text}`, r'{_ISO_8601_PATTERN}', '{group_refs}'), '[|]')"
    return F.expr(f"""CASE
            WHEN `{text}` RLIKE r'{_CASTABLE_PATTERN}' THEN try_cast(`{text}` AS timestamp_ltz)
            WHEN `{text}` RLIKE r'{_ISO_8601_PATTERN}'
                THEN transform(array({parts_sql}), parts -> {_build_timestamp_sql('parts')})[0]
        END""")


def is_rfc3339(text: str) -> Column:
    """Check whether the column `text` is a valid RFC 3339 timestamp, with seconds and an offset."""
    return F.col(text).rlike(_RFC_3339_PATTERN) & parse_iso_time(text).isNotNull()


def _build_timestamp_sql(parts_sql: str) -> str:
    """Build SQL converting an array of `_ISO_GROUPS` values to a timestamp, or null if invalid."""
    text = {name: f"{parts_sql}[{index}]" for index, name in enumerate(_ISO_GROUPS)}
    int_parts = {name: f"int('0' || {part})" for name, part in text.items()}
    year, week = int_parts["year"], int_parts["week"]
    ordinal_date = f"date_add(make_date({year}, 1, 1), {int_parts['day_of_year']} - 1)"
    # ISO week 1 is the week containing January 4.
    week_2_start = f"next_day(make_date({year}, 1, 4), 'Monday')"
    week_date = (
        f"date_add({week_2_start}, 7 * ({week} - 2) + {int_parts['weekday']} - 1)"
    )
    local_date = f"""CASE
        WHEN {text['month']} <> ''
            THEN try_cast(concat_ws('-', {text['year']}, {text['month']}, {text['day']}) AS date)
        WHEN {text['week']} <> '' THEN if(weekofyear({week_date}) = {week}, {week_date}, NULL)
        WHEN year({ordinal_date}) = {year} THEN {ordinal_date}
    END"""
    # The decimal fraction applies to the smallest time unit present.
    unit_seconds = (
        f"if({text['second']} <> '', 1, if({text['minute']} <> '', 60, 3600))"
    )
    fraction_micros = (
        f"bigint(rpad({text['fraction']}, 12, '0')) * {unit_seconds} div 1000000"
    )
    second_of_day = f"(3600 * {int_parts['hour']} + 60 * {int_parts['minute']} + {int_parts['second']})"
    offset_seconds = (
        f"3600 * {int_parts['zone_hour']} + 60 * {int_parts['zone_minute']}"
    )
    epoch_seconds = f"(86400L * unix_date({local_date}) + {second_of_day} - int({text['zone_sign']} || ({offset_seconds})))"
    following_day = f"string(date_from_unix_date(int({epoch_seconds} div 86400)))"
    allows_leap_second = f"{epoch_seconds} % 86400 = 0 AND right({following_day}, 5) IN ('01-01', '07-01')"
    is_valid = f"""CASE
        WHEN {int_parts['hour']} = 24 THEN {second_of_day} = 86400 AND {fraction_micros} = 0
        ELSE {int_parts['second']} < 60 OR {allows_leap_second}
    END"""
    return f"if({is_valid}, timestamp_micros(1000000 * {epoch_seconds} + {fraction_micros}), NULL)"
