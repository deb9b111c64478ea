"""Helpers for matching account ids, amounts and whole words in free text.

Word boundaries and case handling are ASCII-only, so an id next to a Chinese character still matches.
Lookarounds are used because Java's word boundary also treats non-ASCII letters as word characters.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgersift.functions.money import round_to_cents

WORD_START = r"(?<!\w)"
WORD_END = r"(?!\w)"

# C (customer) or M (merchant) followed by at least four digits. The capture groups stay visible after masking.
ACCOUNT_ID = rf"{WORD_START}([CM])[0-9]{{2,}}([0-9]{{2}}){WORD_END}"
REDACTION_MASK = "***"

# A number that is not part of a word or a longer number, with optional thousands separators.
_DIGITS_PATTERN = r"[0-9]++(?:,[0-9]{3}(?![0-9]))*+"
NUMBER_PATTERN = rf"(?<![\w.]){_DIGITS_PATTERN}(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"

# A monetary amount: a number with a leading currency symbol, a thousands separator, or one or two decimal places.
_MONEY_LOOKAROUND = (
    r"(?:(?<=\p{Sc})|(?<=\p{Sc} )|(?=[0-9]{1,3},[0-9]{3}(?![0-9])|[0-9]++\.[0-9]))"
)
AMOUNT_PATTERN = rf"(?<![\w.])(?=[0-9]){_MONEY_LOOKAROUND}{_DIGITS_PATTERN}(?:\.[0-9]{{1,2}}+)?+(?!\w|\.[0-9])"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def has_content(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character. Return false for null input."""
    return F.coalesce(text.rlike(r"\S"), F.lit(False))


def account_ids(text: Column) -> Column:
    """Extract all account ids in order, including duplicates. Return an empty array for null input."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(ACCOUNT_ID), 0)


def first_account_id(text: Column) -> Column:
    """Return the first account id in the text, or null if there is none."""
    return F.regexp_substr(text, F.lit(ACCOUNT_ID))


def _extract_rounded_numbers(text: Column, pattern: str) -> Column:
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return F.transform(
        matches,
        lambda number: round_to_cents(F.replace(number, F.lit(",")).cast("double")),
    )


def amounts(text: Column) -> Column:
    """Extract all monetary amounts in order, including duplicates."""
    return _extract_rounded_numbers(text, AMOUNT_PATTERN)


def numbers(text: Column) -> Column:
    """Extract all numbers, ignoring signs and rounding half up to cents."""
    return _extract_rounded_numbers(text, NUMBER_PATTERN)


def mask_ids_in(text: Column) -> Column:
    """Mask each account id in the text as its first character, three asterisks and its last two digits."""
    return F.regexp_replace(text, ACCOUNT_ID, f"$1{REDACTION_MASK}$2")


def mask_id(account_id: Column) -> Column:
    """Mask an account id regardless of its format. Ids of up to three characters are fully masked."""
    masked = F.concat(
        F.substring(account_id, 1, 1),
        F.lit(REDACTION_MASK),
        F.substring(account_id, -2, 2),
    )
    return F.when(F.length(account_id) <= 3, REDACTION_MASK).otherwise(masked)
