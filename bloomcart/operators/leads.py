"""Status changes of stored quote requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bloomcart.sources.schemas import LEAD_STATUSES


def checked_lead_edits(lead_edits: DataFrame) -> DataFrame:
    """Every distinct edit, with ``valid``: whether its status is exactly one that a lead can have."""
    return lead_edits.dropDuplicates(["seq"]).withColumn("valid", F.coalesce(F.col("status").isin(*LEAD_STATUSES), F.lit(False)))


def apply_lead_edits(leads: DataFrame, edits: DataFrame) -> DataFrame:
    """The final ``status`` of every lead and the number of valid ``edits`` that name it. Leads that only
    edits know are reported with ``found`` false and no status."""
    last = edits.where("valid").groupBy(F.col("lead_id").alias("request_id")).agg(
        F.max_by("status", "seq").alias("_last"), F.count(F.lit(1)).alias("_edits"))
    stored = leads.select("request_id", F.col("status").alias("_status"), F.lit(True).alias("_found"))
    found = F.coalesce(F.col("_found"), F.lit(False))
    return stored.join(last, "request_id", "full").select(
        "request_id", found.alias("found"), F.when(found, F.coalesce("_last", "_status")).alias("status"),
        F.coalesce("_edits", F.lit(0)).cast("bigint").alias("edits"))
