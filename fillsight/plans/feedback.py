"""What reviewers decided on the lines sent to them, and whether the review was worth it."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillsight.functions.columns import clean_text, count_if, fulfillment_rate, number
from fillsight.operators import review as R
from fillsight.sources import tables as S

APPROVED = "approved"
OVERRULED = ("changed", "rejected")


def _triggers(rate: Column, limits: R.Thresholds) -> dict[str, Column]:
    """Whether a line with this fulfilment rate goes to review, by trigger; never null."""
    shortfall = (1 - rate) * number("Quantity_Ordered") * number("Unit_Price")
    big = F.lit(False) if limits.shortfall is None else F.coalesce(shortfall >= limits.shortfall, F.lit(False))
    return {"rate": F.coalesce(rate < limits.rate, F.lit(False)), "shortfall": big}


def reviewed_lines(returned: DataFrame, sales: DataFrame, model_version: str) -> DataFrame:
    """The returned review queue with ``decision``, ``actual_rate`` and ``model_version``.

    ``decision`` is the reviewer's word in lower case without outer white space, null if blank.
    ``actual_rate`` comes from the sales line of the same number.  If several lines carry the
    number, it is their mean; a queue line without a sales line has none.
    """
    actual = (sales.where(F.col("SO_Number").isNotNull()).select("SO_Number", fulfillment_rate().alias("rate"))
              .groupBy("SO_Number").agg(F.avg("rate").alias("actual_rate")))
    return (returned.withColumns({"decision": F.lower(clean_text("human_decision")), "model_version": F.lit(model_version)})
            .join(actual, "SO_Number", "left"))


def feedback_report(lines: DataFrame, limits: R.Thresholds = R.DEFAULT) -> DataFrame:
    """One row per review trigger, and ``any`` for all lines of ``reviewed_lines``.

    A line may fire both triggers.  ``review_precision`` is the share of lines that would have
    gone to review by either trigger had the actual rate been known.  Without lines, counts are
    0 and everything else is null.
    """
    needed = _triggers(F.col("actual_rate"), limits)
    worth = (needed["rate"] | needed["shortfall"]).cast("double")
    rows = []
    for trigger, fired in {**_triggers(number("predicted_fulfillment_rate"), limits), "any": F.lit(True)}.items():
        reviewed = count_if(fired & F.col("decision").isNotNull())
        rows.append(F.struct(
            F.lit(trigger).alias("trigger"), count_if(fired).alias("queue_lines"), reviewed.alias("reviewed_lines"),
            F.try_divide(count_if(fired & (F.col("decision") == APPROVED)), reviewed).alias("approval_rate"),
            F.try_divide(count_if(fired & F.col("decision").isin(*OVERRULED)), reviewed).alias("override_rate"),
            F.avg(F.when(fired, F.col("actual_rate"))).alias("mean_actual_rate"),
            F.avg(F.when(fired, worth)).alias("review_precision")))
    return lines.agg(F.array(*rows).alias("found")).select(F.inline("found"))


def review_feedback_job(returned: DataFrame, sales: DataFrame, model_version: str, out: str,
                        limits: R.Thresholds = R.DEFAULT) -> DataFrame:
    """Store every decision for audit, then report how the review went.

    ``returned`` has the columns of the review queue.  The table ``decisions`` keeps them with the
    model version and the actual rate; the report is computed from that table.
    """
    path = os.path.join(out, "decisions")
    S.write_table(reviewed_lines(returned, sales, model_version), path)
    report = feedback_report(returned.sparkSession.read.parquet(path), limits)
    S.write_json_report(report, os.path.join(out, "feedback"))
    return report
