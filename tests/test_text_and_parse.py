"""Name keys, column-name cleaning and value parsing on hand-made values."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelake.functions import parse
from pricelake.functions.text import name_key, slug, sql_trim, strip_whitespace


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_name_key_cases(spark):
    got = _one(spark, ["São   JOSÉ", "Olho-d'Água", None, "\tRAPERO  DOS\nRARAN ", "sta. nhepipo", "ÇÃÕ ü"], name_key)
    assert got == ["sao jose", "olho-d'agua", None, "rapero dos raran", "sta. nhepipo", "cao u"]


def test_name_key_matches_python_nfd_rule(spark):
    import unicodedata
    samples = ["Goiás", "Piauí", "Maranhão", "Açaí", "Ñandú", "Øster", "ǅemal", "Ångström", "İstanbul"]

    def rule(s):
        d = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.category(c).startswith("M"))
        return " ".join(d.lower().replace(" ", "\x00").split()).replace("\x00", " ")

    assert _one(spark, samples, name_key) == [rule(s) for s in samples]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="aãÁé  \tXyÇ-' ", max_size=12), min_size=1, max_size=8))
def test_name_key_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    once = df.select(name_key(F.col("x")).alias("k"))
    twice = once.select(F.col("k"), name_key(F.col("k")).alias("kk")).collect()
    assert all(r.k == r.kk for r in twice)


def test_slug_examples(spark):
    got = _one(spark, ["PREÇO MÉDIO (R$/l)", "Nº Postos", "  DATA INICIAL ", "", None, "COEF DE VARIAÇÃO"], slug)
    assert got == ["preco_medio_r_l", "no_postos", "data_inicial", "", "", "coef_de_variacao"]


def test_trims(spark):
    assert _one(spark, ["  a\t", "\ta "], sql_trim) == ["a\t", "\ta"]
    assert _one(spark, ["  a\t", "\ta "], strip_whitespace) == ["a", "a"]


def test_optional_decimal(spark):
    got = _one(spark, ["-", "", "n/d", "0.5", " - ", "1.23456", None],
               lambda c: parse.parse_optional_decimal(c, 10, 3))
    assert got == [None, None, None, Decimal("0.500"), None, Decimal("1.235"), None]


def test_strict_parsers_reject_loose_text(spark):
    assert _one(spark, ["2024", "04/01/2026", "2026-01-04"], parse.parse_iso_date)[:2] == [None, None]
    assert _one(spark, ["12.0", "12", " 7 "], parse.parse_integer) == [None, 12, 7]
    assert _one(spark, ["6,12", "6.12", "1e3"], parse.parse_decimal) == [None, Decimal("6.120"), None]
    assert _one(spark, ["22/08/2023", "2023-08-22"], parse.parse_day_first_date)[1] is None
    assert _one(spark, ["6,52", "6.52", "652", "6.520,00", ""], parse.parse_comma_decimal) == \
        [Decimal("6.520"), Decimal("6.520"), Decimal("652.000"), None, None]


def test_slug_equals_a_plain_rewriting_for_every_character_of_the_basic_plane(spark):
    import re
    import unicodedata

    from pyspark.sql import functions as F

    from pricelake.functions.text import slug

    characters = [chr(cp) for cp in range(0x10000) if not 0xD800 <= cp <= 0xDFFF]
    rows = spark.createDataFrame([(i, f"a{c}b") for i, c in enumerate(characters)], "i int, raw string")
    found = {r.i: r.name for r in rows.select("i", slug(F.col("raw")).alias("name")).collect()}
    for i, c in enumerate(characters):
        plain = unicodedata.normalize("NFKD", f"a{c}b").encode("ascii", "ignore").decode().lower()
        assert found[i] == re.sub("[^a-z0-9]+", "_", plain).strip("_"), hex(ord(c))
