"""The refresh jobs on the given tables, and each basic check on rows planted to fail it."""

import datetime as dt
from decimal import Decimal

from rowcompare import assert_same_rows, data_dir
from pricelake.operators import marts, quality
from pricelake.plans import refresh

DAY = dt.date(2024, 1, 7)


def test_refresh_publishes_all_layers_and_stores_the_report(spark, tmp_path):
    root = data_dir("sf0.001")
    report = refresh.full_refresh(spark, root, str(tmp_path)).collect()
    assert len(report) == 7 and len({r.overall for r in report}) == 1
    for row in report:
        assert spark.read.parquet(f"{tmp_path}/check_failures/{row.check_name}").count() == row.failures
        assert row.status == ("pass" if row.failures == 0 else "warn" if row.severity == "warn" else "fail")
    gold = f"{tmp_path}/gold"
    assert_same_rows(spark.read.parquet(f"{gold}/{refresh.STATE_TABLE}"), marts.WEEKLY_STATE_PRICES_SQL, root)
    assert_same_rows(spark.read.parquet(f"{gold}/{refresh.MARGIN_TABLE}"), marts.RETAIL_DISTRIBUTION_MARGIN_SQL, root)
    published = {r.object_name: (r.layer, r.rows) for r in refresh.publish_layers(spark, root, f"{tmp_path}/again").collect()}
    assert set(published) == {*refresh.SILVER_VIEWS, *refresh.GOLD_TABLES}
    assert all(published[view] == ("silver", spark.table(view).count()) for view in refresh.SILVER_VIEWS)
    assert all(published[table] == ("gold", spark.read.parquet(f"{gold}/{table}").count()) for table in refresh.GOLD_TABLES)


def test_basic_checks_find_planted_rows(spark):
    schema = "_source_file string, data_inicial date, produto string, preco_medio_revenda decimal(10,3), nome_municipio_raw string"
    price = Decimal(5)
    staged = spark.createDataFrame([("f", DAY, "GNV", price, "A"), ("f", None, "GNV", price, "B"), ("f", DAY, None, None, "C")], schema)
    assert sorted((r.nome_municipio_raw, r.column_name) for r in quality.check_not_null(staged).collect()) == [
        ("B", "data_inicial"), ("C", "preco_medio_revenda"), ("C", "produto")]
    keys = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "a"), (None, "a")], "code long, name string")
    assert [tuple(r) for r in quality.check_unique(keys, ["code", "name"]).collect()] == [(1, "a", 2)]
    assert [tuple(r) for r in quality.check_unique(keys, ["code"]).collect()] == [(1, 3)]
    assert [tuple(r) for r in quality.check_accepted_values(keys, "name", ["a", "c"]).collect()] == [("b", 1)]
