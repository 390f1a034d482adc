"""Rows that the weekly update sets aside, on a few made-up survey rows."""

import tempfile

from pyspark.sql import functions as F

from pricelake.operators import staging
from pricelake.plans import update


def test_rows_set_aside_are_never_typed(spark):
    # Made-up rows: a price, and the unit line that some files print below their header.
    given = [{"preco_medio_revenda": price, "produto": "GNV", "estado": "ACRE", "municipio": "A"} for price in ("4.100", "R$/l")]
    schema = ", ".join(f"{name} string" for name in update.ROW_COLUMNS)
    rows = spark.createDataFrame([{name: row.get(name) for name in update.ROW_COLUMNS} for row in given], schema)
    out = tempfile.mkdtemp(prefix="set-aside-test-")
    kept = update.set_aside(rows, f"{out}/aside", f"{out}/kept")
    states = spark.createDataFrame([("Acre", "AC")], "uf_nome string, uf_sigla string")
    price = F.col("preco_medio_revenda")
    dear = staging.stage_weekly_prices(kept, states).where(price.isNotNull() & ((price < 1) | (price > 2)))
    assert [str(r.preco_medio_revenda) for r in dear.collect()] == ["4.100"]
    assert [r.failed_fields for r in spark.read.parquet(f"{out}/aside").collect()] == [["preco_medio_revenda"]]
