"""Table-level cleansing operators and the delimited-text source."""

import datetime as dt
from decimal import Decimal

from martkit.operators import clean as C
from martkit.operators.keys import assign_surrogate_keys
from martkit.sources.staging import read_staging_csv
from martkit.sources.tables import read_table, write_table


def test_table_operators_compose(spark):
    df = spark.createDataFrame(
        [(" - ", "11/16/2023 02:30 PM", "R$ 1.850,00", "148.000", "0.85", " sim ", "Ração",
          " loja  São José/SC", "149"),
         ("x ", "bad", "1.200", "7", "abc", "f", "WhatsApp", "Loja Sanja", None)],
        "a string, t string, m string, p string, w string, f string, c string, n string, area string")
    aliases = spark.createDataFrame([("LOJA SANJA", "LOJA SAO JOSE")], "alias_name string, canonical_name string")
    out = (df.transform(lambda d: C.null_placeholders(d, ["a"]))
             .transform(lambda d: C.parse_dates(d, {"t": "us_timestamp"}))
             .transform(lambda d: C.parse_money(d, ["m"]))
             .transform(lambda d: C.parse_numbers(d, {"p": "int", "w": "decimal(6,4)", "area": "int"},
                                                  thousands_cols=["p"]))
             .transform(lambda d: C.standardize_flags(d, "f", [("Sim", ["S", "SIM"]), ("Nao", ["F"])], "?"))
             .transform(lambda d: C.classify_keywords(d, "c", [("WHATS", "WhatsApp"), ("RA", "Racao")],
                                                      ["Nao Informado"], ["label"]))
             .transform(lambda d: C.canonicalize_names(d, "n", aliases=aliases))
             .transform(lambda d: C.band_values(d, "area", [("Pequena", 149), ("Media", 400),
                                                            ("Grande", None)], "Nao Informado", "band"))
             .transform(lambda d: C.add_date_keys(d, {"k": "t"})))
    rows = sorted(out.collect(), key=lambda r: r.a or "")
    first, second = rows
    assert first.a is None and second.a == "x"
    assert first.t == dt.datetime(2023, 11, 16, 14, 30) and second.t is None
    assert (first.m, second.m) == (Decimal("1850.00"), Decimal("1.20"))
    assert (first.p, second.p, first.w, second.w) == (148000, 7, Decimal("0.8500"), None)
    assert (first.f, second.f, first.label, second.label) == ("Sim", "Nao", "Racao", "WhatsApp")
    assert first.n == second.n == "LOJA SAO JOSE"
    assert (first.band, second.band, first.k, second.k) == ("Pequena", "Nao Informado", 20231116, -1)


def test_distinct_spellings_and_keys(spark):
    df = spark.createDataFrame([("Café",), ("CAFE",), ("cafe ",), ("CAFE",), (None,)], "c string")
    got = sorted((r.folded, r.raw, r.lines) for r in C.distinct_spellings(df, "c").collect())
    assert got == [("CAFE", "CAFE", 3), ("CAFE ", "cafe ", 1)]
    keyed = assign_surrogate_keys(spark.createDataFrame([("b",), ("a",)], "v string"), "v", "k")
    assert sorted((r.v, r.k) for r in keyed.collect()) == [("a", 1), ("b", 2)]


def test_csv_to_parquet_round_trip(spark, scratch_dir):
    # Made-up register lines in the extract's own layout: semicolons, odd headers.
    text = ("CodLoja;NomeLoja;Cidade;UF;Mesorregiao;PopulacaoCidade;AreaVenda_m2;FaixaFranquia;"
            "FormatoLoja;CodCDReferencia;DtUltimaAtualizacao\n"
            "LJ-001;Loja Um;São José;SC;Grande Florianópolis;148.000;150;Ouro;Padrao;CD-001;31/03/2024\n"
            "LJ-002;;Itajaí;SC;Vale;;95;Prata;Completa;CD-002;01/02/2024\n")
    path = f"{scratch_dir}/stg_loja.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    header = text.split("\n")[0].split(";")
    df = read_staging_csv(spark, path, "stg_stores", source_columns=header)
    assert df.columns[0] == "store_code" and dict(df.dtypes)["population"] == "string"
    write_table(df, "stores_read", required=("store_code",))
    back = read_table(spark, "stores_read")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    assert sorted(r.store_name for r in back.collect() if r.store_name) == ["Loja Um"]
