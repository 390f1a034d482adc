"""Alias suggestions: closest official town name for each unresolved spelling.

Exact search for every official name within edit distance ``k`` of a
spelling, in the same state, without comparing all pairs. If two strings are
within Levenshtein distance ``k``, deleting at most ``k`` characters from
each yields a common string (a substitution is one deletion on each side).
So both sides are expanded to their deletion neighbourhoods and equi-joined
on (state, variant): only pairs sharing a variant are compared, and every
pair within ``k`` is found. Neighbourhoods grow with the square of name
length, not with the number of towns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_DISTANCE = 2


def deletion_variants(col: str) -> Column:
    """The string and every string made by deleting one or two of its characters."""
    s = F.col(col)
    n = F.length(s)
    positions = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))

    def drop_one(i: Column) -> Column:
        return F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, n))

    def drop_two(i: Column, j: Column) -> Column:
        return F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, j - i - 1),
                        F.substring(s, j + 1, n))

    ones = F.filter(F.transform(positions, lambda i: F.when(i <= n, drop_one(i))), lambda x: x.isNotNull())
    twos = F.flatten(F.transform(positions, lambda i: F.transform(
        F.filter(positions, lambda j: (j > i) & (j <= n) & (i <= n)), lambda j: drop_two(i, j))))
    return F.array_distinct(F.concat(F.array(s), ones, twos))


def fuzzy_town_match(spellings: DataFrame, dim: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One suggestion per spelling whose least distance is <= max_distance and unique.

    ``spellings`` has (nome_municipio_normalizado, uf_sigla); ``dim`` is the
    staged dimension. Spellings with ties at the least distance, or with no
    candidate within range, give no row. Distances count code points.
    """
    if max_distance != MAX_DISTANCE:
        raise ValueError("the deletion neighbourhood is built for distance 2")
    left = (spellings.where(F.col("nome_municipio_normalizado").isNotNull() & F.col("uf_sigla").isNotNull())
            .select("nome_municipio_normalizado", "uf_sigla").distinct()
            .select("nome_municipio_normalizado", "uf_sigla",
                    F.explode(deletion_variants("nome_municipio_normalizado")).alias("_v")))
    right = (dim.where(F.col("nome_municipio_normalizado").isNotNull() & F.col("uf_sigla").isNotNull())
             .select(F.col("nome_municipio_normalizado").alias("_official"), F.col("uf_sigla").alias("_uf"),
                     "codigo_ibge", "nome_municipio")
             .select("*", F.explode(deletion_variants("_official")).alias("_v")))
    pairs = (left.join(right, (left["uf_sigla"] == right["_uf"]) & (left["_v"] == right["_v"]), "inner")
             .select("nome_municipio_normalizado", "uf_sigla", "codigo_ibge", "nome_municipio", "_official")
             .distinct())
    scored = pairs.select("*", F.levenshtein("nome_municipio_normalizado", "_official").alias("distance")) \
        .where(F.col("distance") <= max_distance)
    best = scored.groupBy("nome_municipio_normalizado", "uf_sigla").agg(
        F.min("distance").alias("_best"))
    at_best = scored.join(best, ["nome_municipio_normalizado", "uf_sigla"]).where(F.col("distance") == F.col("_best"))
    unique = (at_best.groupBy("nome_municipio_normalizado", "uf_sigla")
              .agg(F.count_distinct("codigo_ibge").alias("_codes"),
                   F.min_by(F.struct("codigo_ibge", "nome_municipio"), F.col("codigo_ibge")).alias("_m"),
                   F.min("distance").alias("distance"))
              .where(F.col("_codes") == 1))
    return unique.select("nome_municipio_normalizado", "uf_sigla", F.col("_m.codigo_ibge").alias("codigo_ibge"),
                         F.col("_m.nome_municipio").alias("nome_municipio"), F.col("distance").cast("int"))
