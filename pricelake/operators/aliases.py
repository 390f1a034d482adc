"""The next alias dictionary: sound entries kept, unsound ones set aside, new spellings added.

An alias is looked up by name key and state, so a key with two codes would
multiply price rows, and one whose code is no town of that state can only
mislead. Both leave the dictionary and go to curators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.sources.lookups import load_town_aliases

ALIAS_KEYS = ["nome_anp_normalizado", "uf_sigla"]


def judge_aliases(aliases: DataFrame, dim: DataFrame) -> DataFrame:
    """Every entry with the town that its code names in its state, and why it cannot stay (null if it can)."""
    towns = dim.where(F.col("codigo_ibge").isNotNull() & F.col("uf_sigla").isNotNull()) \
        .groupBy("codigo_ibge", "uf_sigla").agg(F.min("nome_municipio").alias("nome_municipio"), F.lit(True).alias("_known"))
    entries = load_town_aliases(aliases).join(towns, ["codigo_ibge", "uf_sigla"], "left")
    valid = F.coalesce("_known", F.lit(False)) & F.col("nome_anp_normalizado").isNotNull()
    codes = entries.where(valid).groupBy(*ALIAS_KEYS).agg(F.count_distinct("codigo_ibge").alias("_codes"))
    reason = F.when(F.col("nome_anp_normalizado").isNull(), "no key") \
        .when(F.col("codigo_ibge").isNull(), "no code") \
        .when(~valid, "no town of this state has the code") \
        .when(F.col("_codes") > 1, "the key has several codes")
    return entries.join(codes, ALIAS_KEYS, "left").select(
        *ALIAS_KEYS, "codigo_ibge", "nome_ibge_correto", "nome_municipio", reason.alias("reason"))


def next_aliases(judged: DataFrame, suggestions: DataFrame) -> DataFrame:
    """One row per key and state: the sound entries, then suggestions for keys that have none.

    ``suggestions`` are rows of ``fuzzy_town_match``. Names are the official
    ones. Repeated entries change nothing.
    """
    kept = judged.where(F.col("reason").isNull()).select(
        *ALIAS_KEYS, "codigo_ibge", F.col("nome_municipio").alias("nome_ibge_correto")).distinct()
    new = suggestions.select(
        F.col("nome_municipio_normalizado").alias("nome_anp_normalizado"), "uf_sigla", "codigo_ibge",
        F.col("nome_municipio").alias("nome_ibge_correto")).join(kept, ALIAS_KEYS, "left_anti")
    return kept.withColumn("origin", F.lit("curated")).unionByName(new.withColumn("origin", F.lit("suggested")))
