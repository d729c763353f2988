"""Scores of predictions: classification error, and the weighted forecast score.

The forecast score weights each artist by the square root of its actual plays
and penalises its root mean squared relative error. ``N`` is the number of
distinct days over all scored rows, not per artist; rows whose actual is 0
have no relative error, are left out of ``sigma`` and are counted instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def classification_metrics(scored: DataFrame, label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """One row: share of rows whose prediction differs from the label, and 1 minus it."""
    wrong = (F.col(prediction) != F.col(label)).cast("double")
    err = scored.agg(F.avg(wrong).alias("error"))
    return err.select("error", (F.lit(1.0) - F.col("error")).alias("accuracy"))


def _rel_sq(y: str, p: str) -> F.Column:
    yc, pc = F.col(y).cast("double"), F.col(p).cast("double")
    return F.when(F.col(y) != 0, F.pow((pc - yc) / yc, 2))


def entity_error(scored: DataFrame, key: str = "artist_id", day: str = "ds",
                 actual: str = "actual", prediction: str = "prediction") -> DataFrame:
    """Per entity: ``sigma = sqrt(sum((p - y) / y)^2 over rows with y != 0) / N)``,
    ``weight = sqrt(sum y)`` and the number of rows with ``y = 0``."""
    # N as a scalar subquery of the same plan: the result stays lazy and no row
    # passes through the driver.
    n_days = scored.select(F.countDistinct(day)).scalar()
    per = scored.groupBy(key).agg(
        # Rows without a prediction leave the error unknown.
        F.when(F.count(prediction) == F.count(F.lit(1)),
               F.coalesce(F.sum(_rel_sq(actual, prediction)), F.lit(0.0))).alias("sq"),
        F.sum(F.col(actual).cast("double")).alias("total"),
        F.count_if(F.col(actual) == 0).alias("zero_rows"),
    )
    return per.select(
        key,
        F.sqrt(F.col("sq") / n_days.cast("double")).alias("sigma"),
        F.sqrt("total").alias("weight"),
        "zero_rows",
    )


def forecast_score(per_entity: DataFrame) -> DataFrame:
    """One row: ``score = sum(weight * (1 - sigma))``, ``max_score = sum(weight)``,
    their percentage (NULL when the maximum is 0; both NULL when a prediction is missing) and the total zero-actual rows."""
    agg = per_entity.agg(
        F.when(F.count("sigma") == F.count(F.lit(1)),
               F.coalesce(F.sum(F.col("weight") * (F.lit(1.0) - F.col("sigma"))), F.lit(0.0))).alias("score"),
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("max_score"),
        F.coalesce(F.sum("zero_rows"), F.lit(0)).cast("long").alias("zero_rows"),
    )
    pct = F.when(F.col("max_score") != 0, F.lit(100.0) * F.col("score") / F.col("max_score"))
    return agg.select("score", "max_score", pct.alias("percent"), "zero_rows")


def forecast_outliers(scored: DataFrame, keys=("artist_id", "ds", "gender"),
                      actual: str = "actual", prediction: str = "prediction") -> DataFrame:
    """Rows with relative error at least 1, or an actual of 0 with a non-zero prediction."""
    y, p = F.col(actual), F.col(prediction)
    cond = F.when(y != 0, _rel_sq(actual, prediction) >= 1).otherwise(p != 0)
    return scored.where(cond).select(*keys, y.cast("long").alias("actual"),
                                     (p - y).cast("long").alias("error"))


def truncate_toward_zero(c: F.Column) -> F.Column:
    """A double prediction truncated toward zero, as BIGINT (may be negative)."""
    return F.when(c.isNull() | F.isnan(c), F.lit(None)).otherwise(c).cast("long")
