"""Short-horizon forecasts of each state's weekly mean price per product.

The series are rows of the weekly state mart, one per week, state and
product: bounded by the calendar and the country's geography, not by the raw
data. Survey series carry outliers (mistyped town prices shift a state's
mean by a factor), so the forecaster is robust:

    forecast = ( median(last 3) + median(last 5) + slope * (h + 2) ) / 2

where ``slope`` is the median of the lag-4 differences / 4 over the last
training values (a Theil-Sen style drift) and ``h`` is the
horizon in weeks from the last training week. Medians ignore a spike that a
last-value forecast would repeat. Everything is window functions and
aggregates per series; no series is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["uf_sigla", "produto"]


def forecast_last_weeks(state_week: DataFrame, horizon_weeks: int = 8, min_train: int = 52, lag: int = 4) -> DataFrame:
    """Forecast the last ``horizon_weeks`` survey weeks of every long enough series.

    Training uses only weeks before the ``horizon_weeks``-th last week of the
    whole table; a series needs ``min_train`` training weeks.
    """
    # The series table is small (weeks x states x products) and feeds several
    # branches below, so it is computed once and pinned by a checkpoint.
    rows = state_week.where(F.col("uf_sigla").isNotNull() & F.col("produto").isNotNull()
                            & F.col("data_inicial").isNotNull()).select(*SERIES, "data_inicial", "preco_medio_uf") \
        .checkpoint()
    last_weeks = [r.data_inicial for r in rows.select("data_inicial").distinct()
                  .orderBy(F.col("data_inicial").desc()).limit(horizon_weeks).collect()]
    if not last_weeks:
        return state_week.sparkSession.createDataFrame([], "uf_sigla string, produto string, data_inicial date, forecast double")
    cut = min(last_weeks)
    train = rows.where(F.col("data_inicial") < F.lit(cut))
    eligible = train.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("_weeks"), F.max("data_inicial").alias("_last")) \
        .where(F.col("_weeks") >= min_train)
    recent = train.where(F.col("preco_medio_uf").isNotNull()).join(eligible.select(*SERIES), SERIES, "left_semi")
    w = Window.partitionBy(*SERIES).orderBy(F.col("data_inicial").desc())
    ranked = recent.withColumn("_rn", F.row_number().over(w))
    ranked = ranked.withColumn("_step", (F.col("preco_medio_uf") - F.lead("preco_medio_uf", lag).over(w)) / lag)
    stats = ranked.groupBy(*SERIES).agg(
        F.median(F.when(F.col("_rn") <= 3, F.col("preco_medio_uf"))).alias("_m3"),
        F.median(F.when(F.col("_rn") <= 5, F.col("preco_medio_uf"))).alias("_m5"),
        F.coalesce(F.median("_step"), F.lit(0.0)).alias("_slope"))
    weeks = F.explode(F.array(*[F.lit(d) for d in sorted(last_weeks)])).alias("data_inicial")
    horizon = F.datediff(F.col("data_inicial"), F.col("_last")) / F.lit(7.0)
    out = eligible.join(stats, SERIES, "inner").select(*SERIES, "_last", "_m3", "_m5", "_slope", weeks)
    forecast = (F.col("_m3") + F.col("_m5") + F.col("_slope") * (horizon + F.lit(2.0))) / F.lit(2.0)
    return out.select(*SERIES, "data_inicial", forecast.alias("forecast"))
