"""Row limits for transaction lookups."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default and maximum number of rows per transaction lookup.
DEFAULT_LIMIT = 10
MAX_LIMIT = 50

INVALID_LIMIT_MESSAGE = "Invalid limit parameter provided. Must be an integer."

_INTEGER_PATTERN = " *+[+-]?[0-9]++ *+"


def clamp_limit(
    raw_limit: Column, default: int = DEFAULT_LIMIT, cap: int = MAX_LIMIT
) -> Column:
    """Clamp the absolute value of a user-supplied limit to `cap`. Return `default` if omitted, null if not an integer."""
    # A double parses any number of digits and is exact well beyond the cap.
    clamped = F.least(F.abs(raw_limit.try_cast("double")), F.lit(cap)).cast("int")
    return F.when(raw_limit.isNull(), default).when(
        raw_limit.rlike(rf"\A{_INTEGER_PATTERN}\z"), clamped
    )


def parse_limit(limit: int | str | None) -> int:
    """Apply the `clamp_limit` rules to a Python value. Raise ValueError if it is not an integer."""
    if limit is None:
        return DEFAULT_LIMIT
    if not re.fullmatch(_INTEGER_PATTERN, str(limit)):
        raise ValueError(INVALID_LIMIT_MESSAGE)
    return int(min(abs(float(str(limit))), MAX_LIMIT))
