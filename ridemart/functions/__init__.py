"""Column expressions used by the typing, dimension and report jobs.

All are compositions of Spark built-ins, so they stay inside whole-stage code
generation; none calls back into Python.
"""

from ridemart.functions.parsing import (
    parse_by_type,
    parse_decimal,
    parse_flag,
    parse_float,
    parse_int,
    parse_iso_date,
    parse_timestamp,
    pattern_regex,
)
from ridemart.functions.calendar import (
    age_by_days,
    age_by_year,
    calendar_label,
    date_of,
    elapsed_minutes,
    minute_of_day,
    range_bucket,
    text_prefix,
)
from ridemart.functions.numeric import half_up_ratio, to_cents

__all__ = [
    "age_by_days", "age_by_year", "calendar_label", "date_of", "elapsed_minutes",
    "half_up_ratio", "minute_of_day", "parse_by_type", "parse_decimal", "parse_flag",
    "parse_float", "parse_int", "parse_iso_date", "parse_timestamp", "pattern_regex",
    "range_bucket", "text_prefix", "to_cents",
]
