"""Hand-computed cases for the cleaning expressions."""

import datetime as dt
from decimal import Decimal

import pytest

from martkit.functions import parse as P
from martkit.functions import text as T
from martkit.functions.numeric import round_ratio
from martkit.functions.sql import col
from martkit.plans import warehouse as W


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(col(expr)).collect()]


def test_us_timestamp(spark):
    got = one_col(spark, ["11/16/2023 02:30 PM", "11/16/2023 12:05 AM", "1/6/2023 2:30 pm",
                          " 03/04/2024 09:00 AM ", "02/30/2023 02:30 PM", "", None,
                          "13/01/2024 01:00 PM", "01/02/2024 13:00 PM", "01/02/2024 00:30 AM"],
                  P.us_timestamp("x"))
    assert got == [dt.datetime(2023, 11, 16, 14, 30), dt.datetime(2023, 11, 16, 0, 5),
                   dt.datetime(2023, 1, 6, 14, 30), dt.datetime(2024, 3, 4, 9, 0),
                   None, None, None, None, None, None]


def test_day_first_mask(spark):
    got = one_col(spark, ["03/04/2024 09:00 AM", "03/25/2024 09:00 AM"],
                  P.us_timestamp("x", day_first=True))
    assert got == [dt.datetime(2024, 4, 3, 9, 0), None]


def test_iso_date(spark):
    got = one_col(spark, ["2024-02-29", " 2024-03-01", "2023-02-29", "2024-2-3", "", None,
                          "2023", "2024-01-01 10:00"], P.iso_date("x"))
    assert got == [dt.date(2024, 2, 29), dt.date(2024, 3, 1), None, None, None, None, None, None]


def test_money(spark):
    got = one_col(spark, ["R$ 1.850,00", "R$1.850,00", "1850.00", "12,5", "-35,00", "", "-", "R$ -",
                          "N/D", "abc", "1.200", None, "0,005"], P.money("x"))
    assert got == [Decimal("1850.00"), Decimal("1850.00"), Decimal("1850.00"), Decimal("12.50"),
                   Decimal("-35.00"), None, None, None, None, None, Decimal("1.20"), None,
                   Decimal("0.01")]


def test_money_thousands(spark):
    got = one_col(spark, ["1.200", "12.345.678", "1.20"], P.money("x", dot="thousands"))
    assert got == [Decimal("1200.00"), Decimal("12345678.00"), Decimal("1.20")]


def test_numbers(spark):
    assert one_col(spark, ["148.000", " 7 ", "abc", None], P.grouped_integer("x")) == [148000, 7, None, None]
    assert one_col(spark, [" 7 ", "-", "1.200", "+3", ""], P.integer("x")) == [7, None, None, 3, None]
    assert one_col(spark, ["0.85", " 1.00", "x"], P.decimal("x", 6, 4)) == [
        Decimal("0.8500"), Decimal("1.0000"), None]


def test_discount_flags(spark):
    got = one_col(spark, [" sim ", "x", "1", "Não", "f", "0", "talvez", None, "NAO SEI", ""],
                  W.discount_label("x"))
    assert got == ["Sim", "Sim", "Sim", "Nao", "Nao", "Nao", "Nao Informado", "Nao Informado",
                   "Nao Informado", "Nao Informado"]


def test_category_rules(spark):
    got = one_col(spark, ["Ração Medicamentosa", "RAÇÃO", "Escova para higiene", "Outros", None],
                  W.category_name(T.fold("x")))
    assert got == ["Medicamento", "Racao", "Racao", "Nao Informado", "Nao Informado"]


def test_channel_rules(spark):
    got = one_col(spark, ["WhatsApp", "app", "Loja Física", "", "Aplicativo", None, " whats "],
                  W.channel_label("x"))
    assert got == ["WhatsApp", "App", "Loja Fisica", "Nao Informado", "Nao Informado",
                   "Nao Informado", "WhatsApp"]


def test_store_name_cleaning(spark):
    decomposed = "Sa\u0303o Jose\u0301"  # accents written as combining marks
    got = one_col(spark, [" loja  São José/SC", "Loja   Sao Jose/sc", f"LOJA {decomposed} /sc",
                          "   ", None, "Loja Sao"], W.store_match_name("x"))
    assert got == ["LOJA SAO JOSE", "LOJA SAO JOSE", "LOJA SAO JOSE", None, None, "LOJA SAO"]


def test_fold_keeps_spaces(spark):
    assert one_col(spark, ["Café", "CAFE", "cafe "], T.fold("x")) == ["CAFE", "CAFE", "CAFE "]


def test_size_bands(spark):
    df = spark.createDataFrame([(149,), (150,), (400,), (401,), (None,)], "x int")
    assert [r[0] for r in df.select(col(W.size_band("x"))).collect()] == [
        "Pequena", "Media", "Media", "Grande", "Nao Informado"]


@pytest.mark.parametrize("n,d,expected", [
    (1, 8, 0.13), (-1, 8, -0.13), (201, 200, 1.01), (2, 3, 0.67), (5, 0, None), (1, -8, -0.13),
])
def test_round_ratio_half_up(spark, n, d, expected):
    df = spark.createDataFrame([(n, d)], "n long, d long")
    assert df.select(round_ratio(col("n"), col("d"))).first()[0] == expected
