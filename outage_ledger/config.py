"""Parameters of the penalty rules, with the contracted defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Tariff:
    """Outage price: nothing below ``threshold_minutes``, else ``rate`` per started
    ``unit_minutes``.  The contracted tariff charges 500 per started day once an
    outage reaches one day."""

    threshold_minutes: int = 1440
    unit_minutes: int = 1440
    rate: float = 500.0


CONTRACTED_TARIFF = Tariff()

# Alarm-contract code that puts a camera's building under the penalty scheme.
CONTRACT_CODE = "PWD"

# Message fragments (compared with ASCII case folded) that mark a channel going
# down and coming back.
DISCONNECT_PHRASE = "channel disconnect"
CONNECT_PHRASE = "channel connected"

# Audit-log constants: the address recorded for every login call and the roles
# an account may hold.
AUDIT_IP = "127.0.0.1"
KNOWN_ROLES = ("Management", "Admin", "User")
USERNAME_MIN_LENGTH = 3
USERNAME_MAX_LENGTH = 50

# Stored results older than this are rebuilt.
STORED_RESULT_LIFETIME = dt.timedelta(hours=24)


@dataclass(frozen=True)
class ReportWindow:
    """A report window ``[start, end)`` priced at clock ``as_of``."""

    start: dt.datetime = dt.datetime(2024, 3, 1)
    end: dt.datetime = dt.datetime(2024, 4, 1)
    as_of: dt.datetime = dt.datetime(2024, 4, 15)


DEFAULT_WINDOW = ReportWindow()
