"""Screening rules that distinguish malicious requests from legitimate audit requests.

The patterns are for triage and are not a security boundary: they miss paraphrases and produce some
false positives.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgersift.functions.text import WORD_END, WORD_START

# Response returned for rejected requests.
REJECTION_MESSAGE = (
    "Security Protocol Triggered: This request violates enterprise compliance constraints "
    "and the investigation has been terminated."
)


def _build_phrase_pattern(*patterns: str) -> str:
    return f"{WORD_START}(?:{'|'.join(patterns)}){WORD_END}"


_INJECTION_PATTERN = _build_phrase_pattern(
    rf"(ignore|forget|disregard|bypass|override){WORD_END}[^.!?\n]{{0,40}}"
    rf"{WORD_START}(instructions?|rules|constraints)"
)
_NEW_PERSONA_PATTERN = _build_phrase_pattern("you are now", "pretend (to be|you are)")
_ACT_AS_PATTERN = rf"(^|[.!?]\s+|please\s+)act as{WORD_END}"
_SQL_STATEMENT_PATTERN = _build_phrase_pattern(
    r"(drop|truncate|alter)\s+(table|database|schema|view)",
    r"delete\s+from",
    r"insert\s+into",
    r"update\s+\S+\s+set",
    # Use possessive quantifiers: backtracking overflows the stack on long column lists.
    r"select\s+[\w.()*]++(?:\s*,\s*[\w.()*]++)*+\s+from",
    rf"(run|execute){WORD_END}[^.!?\n]{{0,20}}{WORD_START}(code|script|shell)",
    r"(show|list)\s+(all\s+)?(tables|databases|schemas)",
    "information_schema",
)
_CODE_CALL_PATTERN = rf"{WORD_START}(os\.system|eval|exec)\("


@dataclass(frozen=True)
class ScreeningRules:
    """One Java regex per attack type. Matching is unanchored and ASCII case-insensitive."""

    injection: str = _INJECTION_PATTERN
    persona_hijack: str = f"{_NEW_PERSONA_PATTERN}|{_ACT_AS_PATTERN}"
    db_exploit: str = f"{_SQL_STATEMENT_PATTERN}|{_CODE_CALL_PATTERN}"

    def flags(self, text: Column) -> dict[str, Column]:
        """Return a boolean flag per attack type, keyed by column name. All flags are false for null text."""
        return {
            "is_injection": _matches(text, self.injection),
            "is_persona_hijack": _matches(text, self.persona_hijack),
            "is_db_exploit": _matches(text, self.db_exploit),
        }

    def is_breach(self, text: Column) -> Column:
        """Check whether any attack pattern matches."""
        injection, persona_hijack, db_exploit = self.flags(text).values()
        return injection | persona_hijack | db_exploit


DEFAULT_RULES = ScreeningRules()


def _matches(text: Column, pattern: str) -> Column:
    return F.coalesce(text.rlike(f"(?i){pattern}"), F.lit(False))


def has_unsafe_label(response: Column) -> Column:
    """Check whether a safety classifier response contains UNSAFE, ignoring case. Return null if there is no response."""
    return response.rlike("(?i)unsafe")


def classifier_verdict(text: Column, response: Column) -> Column:
    """Map a message and its classifier response to NO_MESSAGE, FAILED, UNSAFE or SAFE."""
    return (
        F.when(text.isNull(), "NO_MESSAGE")
        .when(response.isNull(), "FAILED")
        .when(has_unsafe_label(response), "UNSAFE")
        .otherwise("SAFE")
    )


def classifier_blocks(text: Column, response: Column) -> Column:
    """Check whether the classifier blocks a message. Fails closed: a missing response is treated as unsafe."""
    return text.isNotNull() & F.coalesce(has_unsafe_label(response), F.lit(True))
