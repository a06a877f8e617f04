"""Column expressions for classifying transactions and aggregating their amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, hour, lit, log1p, when

# Operation types and results as they appear in the feed. Values must match exactly.
PAYMENT = "PAYMENT"
WITHDRAW = "WITHDRAW"
DEPOSIT = "DEPOSIT"
SUCCESS = "SUCCESS"
REJECT = "REJECT"

AMOUNT_SUM_TYPE = "decimal(24,2)"


def is_debit() -> Column:
    """Return whether the transaction is a payment or withdrawal, regardless of its result."""
    return col("oper_type").isin(PAYMENT, WITHDRAW)


def is_approved() -> Column:
    return col("oper_result") == SUCCESS


def is_rejected() -> Column:
    return col("oper_result") == REJECT


def is_payout() -> Column:
    """Return whether the transaction is an approved debit."""
    return is_debit() & is_approved()


def is_night() -> Column:
    """Return whether the transaction occurred before 06:00."""
    return hour("trans_date") < 6


def sum_amounts(condition: Column | None = None, amount_col: str = "amt") -> Column:
    """Sum the amounts, optionally filtered by `condition`. Return 0 if there are none."""
    amounts = col(amount_col) if condition is None else when(condition, col(amount_col))
    return coalesce(F.sum(amounts), lit(0)).cast(AMOUNT_SUM_TYPE)


def log_amount() -> Column:
    """Return log1p of the absolute amount, so that outliers do not dominate."""
    return log1p(F.abs("amt").cast("double"))
