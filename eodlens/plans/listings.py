"""Listing dates against observed flows: what is missing and what should not be there."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window, functions as F

from eodlens.operators.calendar import day_numbers


def listing_coverage_gaps(flows: DataFrame, master: DataFrame, daily: DataFrame) -> DataFrame:
    """Spans of trading days on which a listed security has no flow row
    (``missing``), or one that isn't listed has (``unexpected``).

    Securities are never paired with all days. Trading days are numbered, a
    listing becomes an interval of numbers, and a gap is where the next
    observed number isn't the next one. The work grows with the flow rows and
    the securities. Days run from the first to the last one with flows; rows on
    other dates or without a code are ignored.
    """
    first, last = flows.agg(F.min("trade_date"), F.max("trade_date")).first()
    if first is None:
        first = last = datetime.date(1970, 1, 1)
    end = last + datetime.timedelta(days=1)
    days = day_numbers(daily.where(F.col("trade_date").between(first, last)), "trade_date", "no")

    # For each calendar date, how many trading days come before it.
    dates = flows.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(end))).alias("trade_date"))
    before = F.count("no").over(Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1))
    dates = dates.join(days, "trade_date", "left").select("trade_date", before.alias("before"))
    within = lambda c: F.least(F.greatest(F.coalesce(c, F.lit(end)), F.lit(first)), F.lit(end))
    listed = (master.select("security_code", within("listed_on").alias("from"), within("delisted_on").alias("to"))
              .join(dates.toDF("from", "from_before"), "from").join(dates.toDF("to", "to_before"), "to")
              .select("security_code", (F.col("from_before") + 1).alias("first_no"), F.col("to_before").alias("last_no"))
              .where("first_no <= last_no"))

    seen = flows.where("security_code IS NOT NULL").join(days, "trade_date").select("security_code", "no")
    seen = seen.join(listed, "security_code", "left").withColumn(
        "expected", F.coalesce(F.col("no").between(F.col("first_no"), F.col("last_no")), F.lit(False)))
    by_day = Window.partitionBy("security_code").orderBy("no")

    edges = listed.select("security_code", F.explode(F.array(F.col("first_no") - 1, F.col("last_no") + 1)).alias("no"))
    missing = (seen.where("expected").select("security_code", "no").union(edges)
               .withColumn("next", F.lead("no").over(by_day)).where("next > no + 1")
               .select("security_code", F.lit("missing").alias("state"), (F.col("no") + 1).alias("first_no"),
                       (F.col("next") - 1).alias("last_no")))
    unexpected = (seen.where("NOT expected").withColumn("run", F.col("no") - F.row_number().over(by_day))
                  .groupBy("security_code", "run").agg(F.min("no").alias("first_no"), F.max("no").alias("last_no"))
                  .select("security_code", F.lit("unexpected").alias("state"), "first_no", "last_no"))
    return (missing.union(unexpected)
            .join(days.toDF("gap_from", "first_no"), "first_no").join(days.toDF("gap_to", "last_no"), "last_no")
            .select("security_code", "gap_from", "gap_to", "state",
                    (F.col("last_no") - F.col("first_no") + 1).cast("int").alias("trading_days")))
