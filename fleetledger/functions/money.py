"""Money conversion expressions.

Raw amounts carry ten decimals and are scaled by ``amount_scale`` to give
money in the document currency.  The scale and the euro factor are folded
into one exact decimal literal, so each conversion is a single exact decimal
multiplication that stays inside whole-stage codegen.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetledger.config import Settings

MONEY = "decimal(38,10)"
RAW = "decimal(24,10)"
# A plain decimal number: optional sign, digits, at most one point.
_PLAIN_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def _factor_literal(value: str) -> Column:
    d = Decimal(value)
    digits = max(len(d.as_tuple().digits), 1)
    scale = max(-d.as_tuple().exponent, 0)
    return F.lit(d).cast(f"decimal({max(digits, scale + 1)},{scale})")


def scaled_factor(currency: Column, cfg: Settings, unknown: str | None) -> Column:
    """amount_scale × euro factor of ``currency`` (exact text).

    ``unknown`` is the factor for any other currency, including '' and NULL:
    None makes those amounts NULL (market rates), "1" treats them as euros
    (audit amounts).
    """
    expr = None
    for code, factor in cfg.euro_factors:
        value = _factor_literal(str(Decimal(factor) * cfg.amount_scale))
        expr = F.when(currency == code, value) if expr is None else expr.when(currency == code, value)
    fallback = (_factor_literal(str(Decimal(unknown) * cfg.amount_scale))
                if unknown is not None else F.lit(None))
    return expr.otherwise(fallback)


def local_amount(raw: Column, cfg: Settings) -> Column:
    """Raw amount × amount_scale, in the document currency."""
    return (raw * _factor_literal(str(cfg.amount_scale))).cast(MONEY)


def euro_amount(raw: Column, currency: Column, cfg: Settings, unknown: str | None) -> Column:
    """Raw amount in euros; see ``scaled_factor`` for unknown currencies."""
    return (raw * scaled_factor(currency, cfg, unknown)).cast(MONEY)


def known_currency(currency: Column, cfg: Settings) -> Column:
    return F.coalesce(currency.isin([c for c, _ in cfg.euro_factors]), F.lit(False))


def parse_amount(text: Column) -> Column:
    """Audit text to decimal(24,10); anything but a plain number gives NULL.

    Values of 10^14 or more do not fit and give NULL as well.
    """
    return F.when(text.rlike(_PLAIN_NUMBER), F.trim(text).try_cast(RAW))


def round_cents(value: Column) -> Column:
    """Round half away from zero to cents."""
    return F.round(value, 2).cast("decimal(18,2)")


def mean_cents(total: str, count: str) -> Column:
    """``total / count`` rounded half away from zero to cents, exactly.

    Takes column names.  The integer quotient (``div``) and its remainder
    avoid the intermediate rounding a fixed-scale decimal division would add.
    """
    scaled = f"(abs({total}) * 100)"
    quotient = f"({scaled} div {count})"
    remainder = f"({scaled} - {quotient} * {count})"
    cents = f"({quotient} + CASE WHEN 2 * {remainder} >= {count} THEN 1 ELSE 0 END)"
    signed = f"(CASE WHEN {total} < 0 THEN -{cents} ELSE {cents} END)"
    return F.expr(
        f"CASE WHEN {count} > 0 THEN CAST(CAST({signed} AS DECIMAL(20,0)) / 100 AS DECIMAL(18,2)) END"
    )
