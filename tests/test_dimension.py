"""The municipality dimension: JSON landing, flattening fallbacks, snapshots and properties."""

import datetime as dt
import json
import os
import tempfile

from rowcompare import data_dir, sort_key
from pricelake.operators import marts, staging
from pricelake.plans import weekly
from pricelake.sources import dimension


def _town(code, name, micro_uf=None, immediate_uf=None):
    """A made-up town record shaped like the official list (codes and names invented)."""
    record = {"id": code, "nome": name}
    if micro_uf is not None:
        record["microrregiao"] = {"id": 1, "nome": "M", "mesorregiao": {"id": 2, "nome": "Meso", "UF": micro_uf}}
    if immediate_uf is not None:
        record["regiao-imediata"] = {"id": 3, "nome": "I", "regiao-intermediaria": {"id": 4, "nome": "In",
                                                                                      "UF": immediate_uf}}
    return record


def test_json_landing_and_fallback(spark):
    sp = {"id": 35, "sigla": "SP", "nome": "São Paulo", "regiao": {"id": 3, "sigla": "SE", "nome": "Sudeste"}}
    towns = [
        _town(3500105, "Adamantina", sp, sp),
        _town(3500204, "Adolfo", None, sp),
        _town(3500303, "Aguaí", {"id": 35, "sigla": "SP", "nome": None, "regiao": None}, sp),
        _town(3500402, "Águas", None, None),
    ]
    folder = tempfile.mkdtemp(prefix="towns-")
    with open(os.path.join(folder, "towns.json"), "w", encoding="utf-8") as fh:
        json.dump(towns, fh, ensure_ascii=False)
    landed = dimension.read_municipalities_json(spark, folder, dt.date(2026, 3, 2))
    flat = {r.codigo_ibge: r for r in dimension.flatten_municipalities(landed).collect()}
    assert (flat[3500105].uf_sigla, flat[3500105].uf_nome, flat[3500105].regiao) == ("SP", "São Paulo", "Sudeste")
    assert (flat[3500204].uf_sigla, flat[3500204].uf_nome, flat[3500204].regiao) == ("SP", None, None)
    assert (flat[3500303].uf_sigla, flat[3500303].uf_nome) == ("SP", None)
    assert flat[3500402].uf_sigla is None and flat[3500402].snapshot_date == dt.date(2026, 3, 2)


def test_snapshot_rerun_replaces_only_that_day(spark):
    root = tempfile.mkdtemp(prefix="snapshots-")
    day1, day2 = dt.date(2026, 3, 2), dt.date(2026, 11, 16)

    def rows(day, names):
        return spark.createDataFrame(
            [(i, n, "SP", "São Paulo", "Sudeste", day) for i, n in enumerate(names)],
            "codigo_ibge bigint, nome_municipio string, uf_sigla string, uf_nome string, regiao string, "
            "snapshot_date date")

    dimension.write_dimension_snapshot(rows(day1, ["a", "b"]), root)
    dimension.write_dimension_snapshot(rows(day2, ["a", "b", "c"]), root)
    dimension.write_dimension_snapshot(rows(day2, ["a", "b", "c"]), root)
    stored = dimension.read_dimension_snapshots(spark, root)
    assert stored.count() == 5
    assert staging.stage_municipalities(stored).count() == 3


def test_marts_do_not_depend_on_partitioning(spark):
    root = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            resolved = weekly.resolved_prices(weekly.weekly_inputs(spark, root)).repartition(int(parts) + 2)
            results.append(sorted((tuple(r) for r in marts.weekly_state_prices(resolved).collect()), key=sort_key))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
