"""Indices, revisions, town changes, aliases and purchase margins on small rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from pricelake.operators import aliases, history, slips

JAN, FEB, MAR, APR = (dt.date(2024, m, 7) for m in range(1, 5))


def weeks(spark, rows):
    data = [(day, town, "GNV", Decimal(price) if price else None) for day, town, price in rows]
    return spark.createDataFrame(data, "data_inicial date, codigo_ibge long, produto string, preco_medio_revenda decimal(10,3)")


def index_of(frame):
    return [(r.month.month, r.previous_month and r.previous_month.month, r.matched_towns, r.link and round(r.link, 9), round(r.price_index, 9))
            for r in history.matched_town_price_index(frame).orderBy("month").collect()]


def test_index_compares_only_towns_priced_in_both_months(spark):
    rows = [(JAN, 1, "5"), (JAN, 2, "4"), (FEB, 1, "6"), (FEB, 2, "4.8"), (FEB, 3, "99")]
    assert index_of(weeks(spark, rows)) == [(1, None, 0, None, 100.0), (2, 1, 2, 1.2, 120.0)]


def test_index_with_gaps_and_months_without_a_match(spark):
    # March has no price; town 1 returns in April, but only town 3 was priced in February.
    rows = [(JAN, 1, "5"), (FEB, 3, "8"), (FEB, 3, None), (FEB, 1, "0"), (APR, 1, "10"), (APR, 3, "6"), (APR + dt.timedelta(7), 3, "2")]
    wanted = [(1, None, 0, None, 100.0), (2, 1, 0, None, 100.0), (4, 2, 1, 0.5, 50.0)]
    assert index_of(weeks(spark, rows)) == wanted
    assert index_of(weeks(spark, [(day, town, price and str(3 * float(price))) for day, town, price in rows])) == wanted


def test_revisions_take_the_first_and_last_publication(spark):
    old, middle, new = (dt.datetime(year, 1, 1) for year in (2024, 2025, 2027))
    rows = [(JAN, 1, old, "6"), (JAN, 1, old, "6"), (JAN, 1, new, "6.060"), (JAN, 2, old, "5"), (JAN, 2, old, "7"), (JAN, 2, middle, "1"),
            (JAN, 2, new, "6"), (JAN, 3, old, "5"), (JAN, 3, old, "6"), (JAN, 4, old, "0"), (JAN, 4, new, "1"), (None, 5, old, "1"), (None, 5, new, "1")]
    data = [(day, town, "GNV", at, Decimal(price)) for day, town, at, price in rows]
    schema = "data_inicial date, codigo_ibge long, produto string, ingested_at timestamp, preco_medio_revenda decimal(10,3)"
    found = history.price_revision_report(spark.createDataFrame(data, schema)).orderBy("codigo_ibge").collect()
    assert [(r.codigo_ibge, r.publications, r.first_price, r.last_price) for r in found] == [(1, 2, 6.0, 6.06), (2, 3, 6.0, 6.0), (4, 2, 0.0, 1.0)]
    assert [r.revision_pct for r in found] == [pytest.approx(0.01), 0.0, None]


def test_town_changes_between_lists(spark):
    # Town 1 leaves and returns; 2 is renamed and moved; 3 only loses its state code; 4 stays in all lists.
    lists = {JAN: [(1, "Alfa", "SP"), (2, "Beta", "SP"), (3, "Gama", "SP"), (4, "Delta", "RJ"), (4, "Delta", "RJ")],
             FEB: [(2, "Betá", "RJ"), (3, "Gama", None), (4, "Delta", "RJ")],
             MAR: [(1, "Alfa", "SP"), (2, "Betá", "RJ"), (3, "Gama", None), (4, "Delta", "RJ")]}
    rows = [(*town, day) for day, towns in lists.items() for town in towns]
    flat = spark.createDataFrame(rows, "codigo_ibge long, nome_municipio string, uf_sigla string, snapshot_date date")
    assert sorted(map(tuple, history.municipality_changes(flat).collect()), key=str) == sorted([
        (FEB, JAN, 1, "removed", "Alfa", None), (FEB, JAN, 2, "renamed", "Beta", "Betá"), (FEB, JAN, 2, "moved", "SP", "RJ"),
        (MAR, FEB, 1, "added", None, "Alfa")], key=str)


def test_next_aliases_name_one_town_each(spark):
    dim = spark.createDataFrame([(1, "São José", "SP"), (2, "Santa Rita", "SP"), (3, "Rio Claro", "RJ")],
                                "codigo_ibge long, nome_municipio string, uf_sigla string")
    entries = [("s jose", "SP", 1, "old name"), ("s jose", "SP", 1, "São José"), ("rita", "SP", 1, "x"), ("rita", "SP", 2, "x"),
               ("claro", "SP", 3, "x"), ("claro", "RJ", 3, "x"), ("claro", "RJ", 99, "x"), (None, "SP", 1, "x"), ("nada", "SP", None, "x")]
    old = spark.createDataFrame(entries, "nome_anp_normalizado string, uf_sigla string, codigo_ibge long, nome_ibge_correto string")
    suggested = spark.createDataFrame([("s jose", "SP", 2, "Santa Rita", 2), ("sta ritta", "SP", 2, "Santa Rita", 1)],
                                      "nome_municipio_normalizado string, uf_sigla string, codigo_ibge long, nome_municipio string, distance int")
    judged = aliases.judge_aliases(old, dim)
    new = aliases.next_aliases(judged, suggested)
    assert sorted(map(tuple, new.collect())) == [
        ("claro", "RJ", 3, "Rio Claro", "curated"), ("s jose", "SP", 1, "São José", "curated"), ("sta ritta", "SP", 2, "Santa Rita", "suggested")]
    left_out = {(r.nome_anp_normalizado, r.codigo_ibge, r.reason) for r in judged.where("reason IS NOT NULL").collect()}
    assert left_out == {("rita", 1, "the key has several codes"), ("rita", 2, "the key has several codes"), (None, 1, "no key"),
                        ("claro", 3, "no town of this state has the code"), ("claro", 99, "no town of this state has the code"), ("nada", None, "no code")}


def test_state_mart_absorbs_loads_without_their_earlier_rows(spark, tmp_path):
    from pricelake.operators import marts
    from pricelake.plans import incremental

    schema = "data_inicial date, data_final date, uf_sigla string, produto string, " + ", ".join(
        f"{c} decimal(10,3)" for c in ("preco_medio_revenda", "preco_minimo_revenda", "preco_maximo_revenda"))

    def load(*rows):
        return spark.createDataFrame([(day, day, uf, "GNV", *[p and Decimal(p) for p in prices]) for day, uf, *prices in rows], schema)

    first = load((JAN, "SP", "6", "5", "7"), (JAN, "SP", None, None, None), (JAN, None, "4", "4", "4"))
    late = load((JAN, "SP", "7", "4.5", "7"), (JAN, None, "5", "3", "4"), (FEB, "RJ", "1", "1", "1"))
    root = f"{tmp_path}/mart"
    assert incremental.merge_into_state_mart(spark, root, first, "a") == 1
    assert incremental.merge_into_state_mart(spark, root, late, "b") == 2
    assert incremental.merge_into_state_mart(spark, root, late, "b") is None
    merged = {tuple(r) for r in incremental.read_state_mart(spark, root).collect()}
    assert merged == {tuple(r) for r in marts.weekly_state_prices(first.union(late)).collect()}
    assert (JAN, JAN, "SP", "GNV", 6.5, Decimal("4.500"), Decimal("7.000"), pytest.approx(0.5**0.5), 3) in [tuple(r) for r in merged]


def quotes(spark, rows):
    data = [(station, "SP", "alfa", "GNV", brand, day, price and Decimal(price), f"Posto {station}", "2026-01-01") for station, brand, day, price in rows]
    return spark.createDataFrame(data, "cnpj_da_revenda string, uf_sigla string, municipio_key string, produto string, bandeira string, "
                                       "data_da_coleta date, valor_de_venda decimal(10,3), revenda string, _ingested_at string")


def test_decimal_slips_are_undone(spark):
    prices = ["5.4", "5.4", "5.4", "54.2", "10.8", "0.54", None]
    data = [("f", "SP", "ALFA", JAN, "GNV", *[price and Decimal(price)] * 3, Decimal("0.5")) for price in prices]
    staged = spark.createDataFrame(data, "_source_file string, uf_sigla string, nome_municipio_raw string, data_inicial date, produto string, preco_medio_revenda "
                                         "decimal(10,3), preco_minimo_revenda decimal(10,3), preco_maximo_revenda decimal(10,3), desvio_padrao_revenda decimal(10,3)")
    found = slips.find_slips(staged)
    report = [(r.column_name, float(r.value), r.shift, round(r.corrected, 9)) for r in slips.slip_report(found).collect()]
    wanted = [(name, value, shift, fixed) for value, shift, fixed in ((54.2, 1, 5.42), (0.54, -1, 5.4)) for name in slips.PRICES]
    assert sorted(report) == sorted([*wanted, (slips.DEVIATION, 0.5, 1, 0.05), (slips.DEVIATION, 0.5, -1, 5.0)])
    mended = [r.preco_medio_revenda for r in slips.undo_slips(found).collect()]
    assert sorted(map(str, mended)) == sorted(["5.400"] * 4 + ["5.420", "10.800", "None"])


def test_release_changes_name_what_later_loads_did(spark):
    schema = "data_inicial date, data_final date, uf_sigla string, produto string, preco_medio_uf double, n_municipios long"
    old = spark.createDataFrame([(JAN, FEB, "SP", "A", 5.0, 2), (JAN, FEB, None, "B", 5.0, 2), (JAN, FEB, "SP", "C", None, 1), (JAN, FEB, "SP", "D", 5.0, 1)], schema)
    new = spark.createDataFrame([(JAN, FEB, "SP", "A", 5.0000001, 2), (JAN, FEB, None, "B", 5.0, 3), (JAN, FEB, "SP", "C", 4.0, 1), (JAN, FEB, "SP", "E", 5.0, 1)], schema)
    found = history.mart_release_changes(old, new).orderBy("produto").collect()
    assert [(r.produto, r.change, r.old_rows, r.new_price) for r in found] == [("B", "revised", 2, 5.0), ("C", "revised", 1, 4.0), ("D", "removed", 1, None), ("E", "added", None, 5.0)]
    assert history.mart_release_changes(new, new).isEmpty()


def test_margins_that_grow_as_prices_close_up(spark):
    rows = [(JAN, 1, "1.1", "0.033"), (FEB, 1, "1.2", "0.024"), (MAR, 1, "1.3", "0.013"), (JAN, 2, "1.1", "0.011"), (APR, 2, "1.1", "0.011")]
    surveyed = spark.createDataFrame([(day, "SP", "GNV", town, Decimal(price), Decimal(spread), 5) for day, town, price, spread in rows],
                                     "data_inicial date, uf_sigla string, produto string, codigo_ibge long, preco_medio_revenda decimal(10,3), "
                                     "desvio_padrao_revenda decimal(10,3), numero_postos_pesquisados int")
    paid = [(day, "SP", "GNV", Decimal(price)) for day in (JAN, FEB, MAR) for price in ("0.9", "1.1", "1.1", "0")]
    wholesale = spark.createDataFrame(paid, "data_inicial date, uf_sigla string, produto string, preco_medio_distribuicao decimal(10,3)")
    found = history.price_coordination_screen(surveyed, wholesale).orderBy("codigo_ibge").collect()
    assert [tuple(r) for r in found] == [(1, "GNV", 3, 0.2, 0.02, -1.0), (2, "GNV", 1, 0.1, 0.01, None)]


def test_constant_margins_or_spreads_have_no_rank_correlation(spark):
    # Town 1 keeps its price, town 2 its spread; town 3 varies in both.
    rows = [(JAN, 1, "1.1", "0.011"), (FEB, 1, "1.1", "0.022"), (JAN, 2, "1", "0.01"), (FEB, 2, "2", "0.02"), (JAN, 3, "1.1", "0.011"), (FEB, 3, "1.2", "0.024")]
    surveyed = spark.createDataFrame([(day, "SP", "GNV", town, Decimal(price), Decimal(spread), 5) for day, town, price, spread in rows],
                                     "data_inicial date, uf_sigla string, produto string, codigo_ibge long, preco_medio_revenda decimal(10,3), "
                                     "desvio_padrao_revenda decimal(10,3), numero_postos_pesquisados int")
    wholesale = spark.createDataFrame([(day, "SP", "GNV", Decimal(1)) for day in (JAN, FEB)],
                                      "data_inicial date, uf_sigla string, produto string, preco_medio_distribuicao decimal(10,3)")
    found = history.price_coordination_screen(surveyed, wholesale).orderBy("codigo_ibge").collect()
    assert [(r.weeks, r.rank_correlation) for r in found] == [(2, None), (2, None), (2, 1.0)]
