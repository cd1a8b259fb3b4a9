"""Outage pricing and money handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from outage_ledger.config import CONTRACTED_TARIFF, Tariff

MONEY = "decimal(18,2)"


def penalty_amount(minutes: Column, tariff: Tariff = CONTRACTED_TARIFF) -> Column:
    """0 for null minutes or fewer than the threshold, else the rate per started unit.

    The first day is a threshold, not a deduction: with the contracted tariff
    1439 minutes cost 0, 1440 cost 500 and 1441 cost 1000.
    """
    units = F.ceil(minutes.cast("decimal(20,0)") / F.lit(tariff.unit_minutes))
    priced = (units * F.lit(tariff.rate).cast("decimal(18,2)")).cast(MONEY)
    return (
        F.when(minutes.isNull() | (minutes < F.lit(tariff.threshold_minutes)), F.lit(0).cast(MONEY))
        .otherwise(priced)
    )


def waived(penalty: Column, waiver_id: Column) -> Column:
    """Any waiver on the row's incident makes the row's penalty 0."""
    return F.when(waiver_id.isNotNull(), F.lit(0).cast(MONEY)).otherwise(penalty).cast(MONEY)


def normalize_money(c: Column) -> Column:
    """Unparseable and null values become 0.00; two decimal places."""
    return F.coalesce(c.try_cast(MONEY), F.lit(0).cast(MONEY))


def money_sum(c: Column) -> Column:
    """Sum of money kept at two decimals (a decimal sum widens), 0.00 for no rows."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)
