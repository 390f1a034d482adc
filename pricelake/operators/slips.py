"""Misplaced decimal points in published prices: found against the product's usual price, and undone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.sources.lookups import bounded_broadcast

PRICES = ["preco_medio_revenda", "preco_minimo_revenda", "preco_maximo_revenda"]
DEVIATION = "desvio_padrao_revenda"


def _shift(price: str) -> F.Column:
    """By how many places the decimal point of a price stands too far right (left if negative); null if it is in place.

    Moved by that many places, the price lies from 2/3 to 3/2 of the typical one. That span is less than tenfold, so
    one number of places at most fits.
    """
    value, typical = F.col(price).cast("double"), F.col("typical_price")
    places = F.round(F.log10(F.when(value > 0, value) / typical)).cast("int")
    moved = value / F.pow(F.lit(10.0), places)
    return F.when((places != 0) & (3 * moved >= 2 * typical) & (2 * moved <= 3 * typical), places)


def find_slips(staged: DataFrame) -> DataFrame:
    """The staged rows with `typical_price` and `shifts`, a number of places or null for each price column.

    The typical price is the median of the product's mean prices in the calendar year. The exact median keeps a count
    of each distinct price, which Spark combines before the shuffle, so a product's rows never meet in one task.
    """
    year = F.year("data_inicial")
    usual = (staged.where((F.col(PRICES[0]) > 0) & F.col("produto").isNotNull() & F.col("data_inicial").isNotNull())
             .groupBy(F.col("produto").alias("_product"), year.alias("_year"))
             .agg(F.percentile(PRICES[0], F.lit(0.5)).alias("typical_price")))
    known = staged.join(bounded_broadcast(usual), (F.col("produto") == F.col("_product")) & (year == F.col("_year")), "left")
    shifts = [_shift(price).alias(price) for price in PRICES] + [_shift(PRICES[0]).alias(DEVIATION)]
    return known.drop("_product", "_year").withColumn("shifts", F.struct(*shifts))


def slip_report(found: DataFrame) -> DataFrame:
    """One row per misplaced decimal point, with the value as published and as corrected."""
    cells = [F.struct(F.lit(name).alias("column_name"), F.col(name).cast("decimal(10,3)").alias("value"), F.col("shifts")[name].alias("shift"))
             for name in [*PRICES, DEVIATION]]
    rows = found.select("_source_file", "uf_sigla", "nome_municipio_raw", "data_inicial", "produto", "typical_price", F.inline(F.array(*cells)))
    return (rows.where(F.col("shift").isNotNull() & F.col("value").isNotNull())
            .select("_source_file", "uf_sigla", "nome_municipio_raw", "data_inicial", "produto", "column_name", "value", "typical_price", "shift",
                    (F.col("value").cast("double") / F.pow(F.lit(10.0), "shift")).alias("corrected")))


def undo_slips(found: DataFrame) -> DataFrame:
    """All staged rows with their decimal points in place, to the thousandth; other values stay as they are."""
    mended = {name: F.when(F.col("shifts")[name].isNull(), F.col(name)).otherwise(
        (F.col(name).cast("double") / F.pow(F.lit(10.0), F.col("shifts")[name])).cast(found.schema[name].dataType)) for name in [*PRICES, DEVIATION]}
    return found.withColumns(mended).drop("typical_price", "shifts")
