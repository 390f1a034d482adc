"""Marts, resolution and checks on small hand-computed cases."""

import datetime as dt
from decimal import Decimal as D

import pytest

from pricelake.operators import marts, quality, staging

WEEK = dt.date(2026, 1, 4)
END = dt.date(2026, 1, 10)
PRICE_ROW = ("data_inicial date, data_final date, uf_sigla string, produto string, codigo_ibge bigint, "
             "nome_municipio_ibge string, preco_medio_revenda decimal(10,3), desvio_padrao_revenda decimal(10,3), "
             "preco_minimo_revenda decimal(10,3), preco_maximo_revenda decimal(10,3)")


def prices(spark, rows):
    """Made-up resolved price rows: (uf, product, mean price, deviation), one town per row."""
    data = [(WEEK, END, uf, prod, 1000 + i, f"Town {i}", D(p) if p is not None else None,
             D(sd) if sd is not None else None,
             D(p) - 1 if p is not None else None, D(p) + 1 if p is not None else None)
            for i, (uf, prod, p, sd) in enumerate(rows)]
    return spark.createDataFrame(data, PRICE_ROW)


def test_weekly_state_prices_mean_spread_and_count(spark):
    df = prices(spark, [("SP", "GNV", "6.000", "0.1"), ("SP", "GNV", "6.200", "0.1"),
                        ("SP", "GNV", "6.400", "0.1"), ("RJ", "GNV", "5.000", "0.1")])
    out = {r.uf_sigla: r for r in marts.weekly_state_prices(df).collect()}
    assert out["SP"].preco_medio_uf == pytest.approx(6.2)
    assert out["SP"].desvio_padrao_uf == pytest.approx(0.2)
    assert out["SP"].n_municipios == 3
    assert out["RJ"].desvio_padrao_uf is None


def test_national_series_averages_town_rows(spark):
    df = prices(spark, [("SP", "GNV", "6.000", None), ("SP", "GNV", "6.000", None), ("RJ", "GNV", "9.000", None)])
    (row,) = marts.national_price_series(df).collect()
    assert row.preco_medio_brasil == pytest.approx(7.0)


def test_dispersion(spark):
    df = prices(spark, [("SP", "GNV", "3.000", "0.100"), ("SP", "GNV", "0.000", "0.100"),
                        ("SP", "GNV", "4.000", None)])
    got = sorted((r.coeficiente_variacao for r in marts.price_dispersion(df).collect()), key=lambda x: (x is None, x))
    assert got == [0.0333, None, None]


@pytest.mark.parametrize("rows,expected", [
    (["6.000"] * 5 + ["9.000"], [2.041]),
    (["6.000"] * 4 + ["9.000"], []),
    (["6.000"] * 7, []),
])
def test_top_anomalies(spark, rows, expected):
    df = prices(spark, [("SP", "GNV", p, None) for p in rows])
    assert [r.z_score for r in marts.top_anomalies(df).collect()] == expected


def test_retail_distribution_margin(spark):
    state = spark.createDataFrame([(WEEK, "SP", "GNV", 6.2), (WEEK, "RJ", "GNV", 6.2)],
                                  "data_inicial date, uf_sigla string, produto string, preco_medio_uf double")
    dist = spark.createDataFrame([(WEEK, "SP", "GNV", D("5.000")), (WEEK, "RJ", "GNV", D("0.000"))],
                                 "data_inicial date, uf_sigla string, produto string, preco_medio_distribuicao decimal(10,3)")
    got = {r.uf_sigla: r for r in marts.retail_distribution_margin(state, dist).collect()}
    assert got["SP"].margem_absoluta == D("1.200") and got["SP"].margem_relativa == 0.24
    assert got["RJ"].margem_absoluta == D("6.200") and got["RJ"].margem_relativa is None
    empty = marts.retail_distribution_margin(state, None)
    assert empty.count() == 0 and empty.schema == marts.MARGIN_SCHEMA


def test_state_lookup(spark):
    states = spark.createDataFrame([("Pará", "PA"), ("Paraná", "PR")], "uf_nome string, uf_sigla string")
    df = spark.createDataFrame([("PARA",), ("PARANA",), ("ATLANTIDA",), (None,)], "estado string")
    got = {r.estado: r.uf_sigla for r in staging.state_codes(df, states).collect()}
    assert got == {"PARA": "PA", "PARANA": "PR", "ATLANTIDA": None, None: None}


@pytest.mark.parametrize("unresolved,total,fails", [(2, 100, False), (3, 100, True), (0, 0, False)])
def test_match_rate(spark, unresolved, total, fails):
    df = spark.createDataFrame([(i < unresolved,) for i in range(total)], "municipio_nao_resolvido boolean")
    assert (quality.check_match_rate(df).count() == 1) is fails


def test_price_range_bounds(spark):
    rows = [("GLP", "40"), ("GLP", "200"), ("GLP", "39.999"), ("GNV", "0"), ("GNV", "20"),
            ("GNV", "20.001"), (None, "500"), ("GNV", None)]
    df = spark.createDataFrame([("f", "t", WEEK, p, D(v) if v else None) for p, v in rows],
                               "_source_file string, nome_municipio_raw string, data_inicial date, produto string, "
                               "preco_medio_revenda decimal(10,3)")
    got = sorted(str(r.preco_medio_revenda) for r in quality.check_price_range(df).collect())
    assert got == ["20.001", "39.999"]


def test_report_warns_without_failing(spark):
    empty = spark.createDataFrame([], "x int")
    one = spark.createDataFrame([("OLEO DIESEL S-10", 3)], "produto string, n bigint")
    report = quality.quality_report([
        quality.Check("check_accepted_products", "stg", "warn", one),
        quality.Check("check_not_null", "stg", "error", empty)]).collect()
    by = {r.check_name: r for r in report}
    assert by["check_accepted_products"].status == "warn"
    assert {r.overall for r in report} == {"pass"}
    failing = quality.quality_report([quality.Check("check_not_null", "stg", "error", one)]).collect()
    assert failing[0].status == "fail" and failing[0].overall == "fail"


def test_stage_weekly_prices_fails_on_bad_strict_value(spark):
    cols = ["data_inicial", "data_final", "regiao", "estado", "municipio", "produto",
            "numero_de_postos_pesquisados", "unidade_de_medida", "preco_medio_revenda", "desvio_padrao_revenda",
            "preco_minimo_revenda", "preco_maximo_revenda", "margem_media_revenda", "coef_de_variacao_revenda",
            "_ingested_at", "_source_file"]
    good = ["2026-01-04", "2026-01-10", "SUL", "PARANA", "X", "GNV", "12", "R$/m3", "4.000", "0.100",
            "3.900", "4.100", "-", "0.0250", "2026-01-12T00:00:00.000000+00:00", "f.xlsx"]
    bad = list(good)
    bad[8] = "-"
    states = spark.createDataFrame([("Paraná", "PR")], "uf_nome string, uf_sigla string")
    ok = spark.createDataFrame([tuple(good)], ", ".join(f"{c} string" for c in cols))
    assert staging.stage_weekly_prices(ok, states).count() == 1
    broken = spark.createDataFrame([tuple(bad)], ", ".join(f"{c} string" for c in cols))
    failures = staging.find_cast_failures(broken).collect()
    assert [(r.field, r.value) for r in failures] == [("preco_medio_revenda", "-")]
    with pytest.raises(Exception):
        staging.stage_weekly_prices(broken, states).collect()
