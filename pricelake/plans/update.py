"""The weekly update, end to end: land new survey files, rebuild every mart from old and new rows, check them.

Files name some columns in more than one way. Their bronze keeps the names as
published; here every row takes the names that staging reads. Rows with a value
that does not cast, such as the source notes below a table, are set aside in a
table of their own and never reach staging.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators import staging
from pricelake.plans import landing, refresh
from pricelake.plans.weekly import WEEKLY_FEED, weekly_inputs
from pricelake.sources import bronze
from pricelake.sources.tables import read_table

SURVEY_COLUMNS = [
    "data_inicial", "data_final", "regiao", "estado", "municipio", "produto", "numero_de_postos_pesquisados",
    "unidade_de_medida", "preco_medio_revenda", "desvio_padrao_revenda", "preco_minimo_revenda",
    "preco_maximo_revenda", "margem_media_revenda", "coef_de_variacao_revenda",
]
# Other names under which files publish a column.
OTHER_NAMES = {"numero_de_postos_pesquisados": ["no_postos"], "preco_medio_revenda": ["preco_medio_r_l"]}
ROW_COLUMNS = [*SURVEY_COLUMNS, "_ingested_at", "_source_file", "fonte", "ano_mes"]


def survey_rows(rows: DataFrame) -> DataFrame:
    """Bronze rows under the survey's own column names.

    A column's own name goes before its other names; a column that no name
    gives is null, and columns with unknown names are left out.
    """
    def column(name: str) -> F.Column:
        given = [F.col(n).cast("string") for n in [name, *OTHER_NAMES.get(name, [])] if n in rows.columns]
        return F.coalesce(*given, F.lit(None).cast("string")).alias(name)

    return rows.select(*map(column, ROW_COLUMNS))


def set_aside(rows: DataFrame, path: str, kept_path: str) -> DataFrame:
    """Store the rows that staging could not type, with the fields at fault; returns the other rows.

    The other rows are stored as well: Spark may merge a filter on a staged value with the one that tells the
    rows apart, and would then type, and fail on, the very rows that are set aside.
    """
    judged = rows.withColumn("failed_fields", staging.failed_fields())
    judged.where(F.size("failed_fields") > 0).write.mode("overwrite").parquet(path)
    judged.where(F.size("failed_fields") == 0).drop("failed_fields").write.mode("overwrite").parquet(kept_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(kept_path)


def weekly_update(spark: SparkSession, files: DataFrame, root: str, out_root: str, log_root: str) -> DataFrame:
    """Land ``files`` and refresh everything that depends on bronze; returns the weekly state prices.

    ``root`` holds the earlier bronze and the lookups. Under ``out_root`` stay
    ``bronze`` (the files landed by this job so far), ``set_aside``, ``survey_rows``, ``silver``,
    ``gold``, ``check_failures`` and ``quality_report``. The log tells which files
    are loaded, so a second run lands nothing and gives the same rows.
    """
    landing.land_files(spark, files, f"{out_root}/bronze", log_root)
    inputs = weekly_inputs(spark, root)
    rows = survey_rows(inputs.bronze)
    if not bronze.landed_files(spark, f"{out_root}/bronze").isEmpty():
        rows = rows.unionByName(survey_rows(bronze.scan_bronze(spark, f"{out_root}/bronze", WEEKLY_FEED)))
    inputs = replace(inputs, bronze=set_aside(rows, f"{out_root}/set_aside", f"{out_root}/survey_rows"))
    gold = refresh.build_and_check(spark, inputs, read_table(spark, root, "distribution_prices"), out_root)
    return spark.read.parquet(gold[refresh.STATE_TABLE])
