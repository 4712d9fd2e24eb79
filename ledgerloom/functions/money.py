"""Money expressions: exact yen conversion, rounding and signs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_yen(c) -> Column:
    """Round a decimal half away from zero to whole yen as BIGINT.

    Spark rounds decimals HALF_UP, which is half away from zero; inputs are kept
    in decimals so ``100 x 1.005`` rounds to 101, not the 100 a double gives.
    """
    return F.round(_col(c), 0).cast("bigint")


def foreign_to_yen(amount, rate) -> Column:
    """``round(amount x coalesce(rate, 1))`` computed exactly in decimals."""
    rate = F.coalesce(_col(rate), F.lit(1).cast("decimal(12,6)"))
    return round_yen(_col(amount) * rate)


def signed(side, amount) -> Column:
    """+amount for a debit, -amount for a credit."""
    return F.when(_col(side) == "debit", _col(amount)).otherwise(-_col(amount))


def safe_div(num, den) -> Column:
    """Ratio as a double; a zero or NULL divisor gives NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def nonneg(c) -> Column:
    """``max(c, 0)``; NULL stays NULL (unlike ``greatest``, which skips NULLs)."""
    c = _col(c)
    return F.when(c < 0, F.lit(0)).otherwise(c)
