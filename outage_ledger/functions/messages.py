"""Classify alarm messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from outage_ledger.config import CONNECT_PHRASE, DISCONNECT_PHRASE
from outage_ledger.functions.text import ascii_lower


def is_disconnect(message: Column | str = "message", phrase: str = DISCONNECT_PHRASE) -> Column:
    """True when the message holds the phrase in any ASCII case; false for null."""
    return F.coalesce(ascii_lower(F.col(message) if isinstance(message, str) else message).contains(phrase), F.lit(False))


def is_connect(message: Column | str = "message", phrase: str = CONNECT_PHRASE) -> Column:
    return F.coalesce(ascii_lower(F.col(message) if isinstance(message, str) else message).contains(phrase), F.lit(False))
