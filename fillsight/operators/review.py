"""Turn predicted fulfilment rates into risk bands, shortfall values and review decisions.

Every rule is a null-safe column expression, so routing runs inside generated code on
whatever rows carry a prediction -- batch or stream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillsight.functions.columns import clip01, number, risk_band

# Review reason texts, in the order they appear in review_reason.
REASON_RATE = "predicted fulfillment rate below threshold"
REASON_SHORTFALL = "estimated shortfall value above threshold"
REASON_ZERO_STOCK = "product has severe zero-stock history"
REASON_SHORT_RECEIPT = "supplier has severe short-receipt history"
REASONS = (REASON_RATE, REASON_SHORTFALL, REASON_ZERO_STOCK, REASON_SHORT_RECEIPT)

PREDICTION_COLUMNS = ["SO_Number", "Product", "Pharmacy_Name", "Quantity_Ordered", "Unit_Price",
                      "predicted_fulfillment_rate", "predicted_risk_band",
                      "estimated_shortfall_value", "review_required", "review_reason"]
REVIEWER_FIELDS = ["human_decision", "adjusted_quantity", "reviewer", "review_notes",
                   "review_timestamp", "final_outcome"]
QUEUE_COLUMNS = [c for c in PREDICTION_COLUMNS if c != "review_required"] + REVIEWER_FIELDS


@dataclass(frozen=True)
class Thresholds:
    """Review thresholds.  ``shortfall`` None turns the shortfall trigger off."""
    rate: float = 0.40
    shortfall: float | None = 500_000.0
    zero_stock: float = 0.70
    short_receipt: float = 0.90
    context: bool = True


DEFAULT = Thresholds()
# Batch scoring when the settings leave the thresholds out.
BATCH_WITHOUT_SETTINGS = Thresholds(rate=0.50, shortfall=None)
# The fallback scoring profile: higher rate limit, lower shortfall limit, no context.
FALLBACK = Thresholds(rate=0.50, shortfall=100_000.0, context=False)
PROFILES = {"default": DEFAULT, "settings_absent": BATCH_WITHOUT_SETTINGS, "fallback": FALLBACK}


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def add_prediction_context(df: DataFrame, thresholds: Thresholds = DEFAULT,
                           rate_col: str = "predicted_fulfillment_rate",
                           clip_rate: bool = True) -> DataFrame:
    """Add band, shortfall value and review decision; other columns are kept.

    With ``clip_rate`` the rate is clipped to [0, 1] first and the clipped rate is used
    everywhere (the standard profile).  Without it the rate and the shortfall use the
    value as predicted, and only the band sees the clipped rate (the fallback profile).
    """
    raw = number(rate_col)
    rate = clip01(raw) if clip_rate else raw
    shortfall = (1 - rate) * number("Quantity_Ordered") * number("Unit_Price")
    low_rate = _true(rate < thresholds.rate)
    big_shortfall = (_true(shortfall >= thresholds.shortfall)
                     if thresholds.shortfall is not None else F.lit(False))
    flagged = low_rate | big_shortfall
    parts = [F.when(low_rate, F.lit(REASON_RATE)), F.when(big_shortfall, F.lit(REASON_SHORTFALL))]
    if thresholds.context:
        cols = set(df.columns)
        if "inv_zero_stock_rate" in cols:
            parts.append(F.when(flagged & _true(number("inv_zero_stock_rate") > thresholds.zero_stock),
                                F.lit(REASON_ZERO_STOCK)))
        if "po_short_receipt_rate" in cols:
            parts.append(F.when(flagged & _true(number("po_short_receipt_rate")
                                                >= thresholds.short_receipt),
                                F.lit(REASON_SHORT_RECEIPT)))
    return df.withColumns({
        rate_col: rate,
        "predicted_risk_band": risk_band(clip01(raw)),
        "estimated_shortfall_value": shortfall,
        "review_required": flagged,
        "review_reason": F.concat_ws("; ", *parts),
    })


def queue_order() -> list[Column]:
    """Highest shortfall first (missing last), then lowest rate, then order number."""
    return [F.col("estimated_shortfall_value").desc_nulls_last(),
            F.col("predicted_fulfillment_rate").asc_nulls_last(),
            F.col("SO_Number").asc_nulls_last()]


def review_queue(predictions: DataFrame) -> DataFrame:
    """Flagged lines only, with blank reviewer fields (unsorted; see ``queue_order``)."""
    blanks = {c: F.lit("") for c in REVIEWER_FIELDS}
    return (predictions.where(_true(F.col("review_required")))
            .withColumn("review_reason", F.coalesce(F.col("review_reason"), F.lit("")))
            .withColumns(blanks).select(*QUEUE_COLUMNS))
