"""Analyses checked against brute-force versions and held-out accuracy."""

import datetime as dt
import math
import statistics
from decimal import Decimal as D
from fractions import Fraction

import pytest

from rowcompare import data_dir, duck_rows
from pricelake.operators import analytics, fuzzy
from pricelake.operators.marts import WEEKLY_STATE_PRICES_SQL
from pricelake.operators.staging import STAGED_MUNICIPALITIES_SQL
from pricelake.plans import analysis


def trim_brute_force(values, k=3):
    xs, rounds = [Fraction(v) for v in values], 0
    while len(xs) >= 3:
        n = len(xs)
        m = sum(xs) / n
        var = sum((x - m) ** 2 for x in xs) / (n - 1)
        keep = [x for x in xs if (x - m) ** 2 <= k * k * var]
        if len(keep) == n:
            break
        rounds, xs = rounds + 1, keep
    return float(sum(xs) / len(xs)), len(xs), rounds


def test_iterative_trim_small_groups(spark):
    groups = {"A": ["6.000"] * 20 + ["60.000", "0.600"], "B": ["5.000", "5.100"], "C": ["4.000"] * 12 + ["40.000"],
              "D": ["1.000"] * 30 + ["2.000", "3.000", "50.000"]}
    rows = [(g, dt.date(2026, 1, 4), D(v)) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "produto string, data_inicial date, preco_medio_revenda decimal(10,3)")
    got = {r.produto: (r.trimmed_mean, r.rows_kept, r.rounds) for r in analytics.iterative_outlier_trim(df).collect()}
    for g, vs in groups.items():
        mean, kept, rounds = trim_brute_force(vs)
        assert got[g][1:] == (kept, rounds)
        assert got[g][0] == pytest.approx(mean, rel=1e-12)


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_deletion_neighbourhood_finds_every_close_pair(spark):
    dim = spark.createDataFrame([(1, "Abc", "abc", "SP"), (2, "Abd", "abd", "SP"), (3, "Xyzzy", "xyzzy", "SP"),
                                 (4, "Ação", "acao", "SP"), (5, "Abc", "abc", "RJ"), (6, "", "", "SP")],
                                "codigo_ibge bigint, nome_municipio string, nome_municipio_normalizado string, uf_sigla string")
    spellings = spark.createDataFrame([("abx", "SP"), ("xyzy", "SP"), ("acaoo", "SP"), ("qqqqqq", "SP"), ("ab", "RJ"),
                                       ("a", "SP")], "nome_municipio_normalizado string, uf_sigla string")
    got = {r.nome_municipio_normalizado: (r.codigo_ibge, r.distance)
           for r in fuzzy.fuzzy_town_match(spellings, dim).collect()}
    assert got == {"xyzy": (3, 1), "acaoo": (4, 1), "ab": (5, 1), "a": (6, 1)}


def test_forecast_beats_repeating_the_last_value(spark):
    root = data_dir("sf0.1")
    forecasts = {(r.uf_sigla, r.produto, r.data_inicial): r.forecast
                 for r in analysis.forecast_state_prices(spark, root).collect()}
    _, rows = duck_rows(f"SELECT uf_sigla, produto, data_inicial, preco_medio_uf FROM ({WEEKLY_STATE_PRICES_SQL}) w "
                        "WHERE uf_sigla IS NOT NULL AND produto IS NOT NULL AND data_inicial IS NOT NULL "
                        "ORDER BY 1, 2, 3", root)
    cut = sorted({r[2] for r in rows})[-8]
    series = {}
    for u, p, d, v in rows:
        series.setdefault((u, p), []).append((d, v))
    err, naive = [], []
    for (u, p), s in series.items():
        train = [v for d, v in s if d < cut and v is not None]
        for d, v in s:
            if d >= cut and v and (u, p, d) in forecasts:
                err.append(abs(v - forecasts[(u, p, d)]) / abs(v))
                naive.append(abs(v - train[-1]) / abs(v))
    assert err and statistics.mean(err) <= 0.03
    assert statistics.mean(err) <= statistics.mean(naive)


def test_rolling_mean_counts_only_weeks_present(spark):
    weeks = [dt.date(2026, 1, 4), dt.date(2026, 1, 11), dt.date(2026, 2, 15)]
    df = spark.createDataFrame([("SP", "GNV", w, v) for w, v in zip(weeks, [1.0, 3.0, 5.0])],
                               "uf_sigla string, produto string, data_inicial date, preco_medio_uf double")
    got = [(r.mean_4w, r.weeks_present) for r in analytics.rolling_four_week_mean(df).orderBy("data_inicial").collect()]
    assert got == [(1.0, 1), (2.0, 2), (5.0, 1)]
    assert not math.isnan(got[0][0])
