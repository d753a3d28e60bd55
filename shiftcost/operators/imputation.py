"""A learned alternative to the flat daily mean for shifts missing a punch.

The flat daily mean minimises squared error on the day; pay questions are
about absolute error, which a median minimises.  The model is a table of
median durations learned from complete shifts, keyed by the hour of the
punch that is present (checkin hour when checkout is missing, checkout hour
when checkin is missing) and drawn towards the overall median as if that many
more shifts had it; rows missing both punches get the overall median.  Learning is a grouped approximate
percentile, so it runs as one partially aggregated Spark job however many
shifts there are; the model itself has at most 2 x 24 + 1 rows and is
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftcost.functions.rounding import HOURS_TYPE

PRIOR_SHIFTS = 30
ACCURACY = 10000


def _hour(col: str):
    return F.floor(F.col(col) / 3600).cast("int")


def fit(train: DataFrame) -> DataFrame:
    """Model rows: (side, hour, median_secs); side 'in', 'out' or 'all' (hour -1).

    ``train`` holds complete rows with ``checkin_secs``, ``checkout_secs`` and
    ``_secs``.
    """
    med = F.percentile_approx("_secs", 0.5, ACCURACY).cast("double")
    by_in = train.groupBy(_hour("checkin_secs").alias("hour")).agg(
        med.alias("median_secs"), F.count(F.lit(1)).alias("support")
    ).withColumn("side", F.lit("in"))
    by_out = train.groupBy(_hour("checkout_secs").alias("hour")).agg(
        med.alias("median_secs"), F.count(F.lit(1)).alias("support")
    ).withColumn("side", F.lit("out"))
    overall = train.agg(med.alias("median_secs"), F.count(F.lit(1)).alias("support")).select(
        F.lit(-1).alias("hour"), "median_secs", "support", F.lit("all").alias("side")
    )
    cols = ["side", "hour", "median_secs", "support"]
    model = by_in.select(cols).unionByName(by_out.select(cols)).unionByName(overall.select(cols))
    middle = overall.first()["median_secs"]
    drawn = (F.col("median_secs") * F.col("support") + F.lit(middle) * PRIOR_SHIFTS) / (F.col("support") + PRIOR_SHIFTS)
    return model.withColumn("median_secs", F.when(F.col("side") == "all", F.col("median_secs")).otherwise(drawn))


def predict(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_secs`` (DOUBLE in [0, 86400)) and ``predicted_hours``.

    A row with a checkin uses the checkin-hour median; else one with a
    checkout uses the checkout-hour median; else the overall median.
    """
    m = F.broadcast(model)
    by_in = m.where("side = 'in'").select(F.col("hour").alias("_hin"), F.col("median_secs").alias("_p_in"))
    by_out = m.where("side = 'out'").select(F.col("hour").alias("_hout"), F.col("median_secs").alias("_p_out"))
    overall = model.where("side = 'all'").first()["median_secs"]
    keyed = rows.withColumns(
        {"_hin": _hour("checkin_secs"), "_hout": _hour("checkout_secs"), "_p_all": F.lit(overall)}
    )
    joined = keyed.join(by_in, "_hin", "left").join(by_out, "_hout", "left")
    pred = F.when(F.col("checkin_secs").isNotNull(), F.coalesce("_p_in", "_p_all")).when(
        F.col("checkout_secs").isNotNull(), F.coalesce("_p_out", "_p_all")
    ).otherwise(F.col("_p_all"))
    pred = F.least(F.greatest(pred, F.lit(0.0)), F.lit(86399.0))
    return joined.withColumn("predicted_secs", pred).withColumn(
        "predicted_hours",
        F.round(F.col("predicted_secs").cast("decimal(20,8)") / F.lit(3600), 2).cast(HOURS_TYPE),
    ).drop("_hin", "_hout", "_p_in", "_p_out", "_p_all")
