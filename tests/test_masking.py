"""Golden vectors for key hashing, name masking and address masking."""

import pytest
from pyspark.sql import functions as F

from nightwatch.functions import normalize_address, pseudonymize, with_masked_address, with_masked_name

# All names and addresses below are made up for the tests.
KEYS = [
    ("1", "1", "59510d91"), ("12", "34", "c269008f"), ("012", "34", "c269008f"), ("12", "034", "11c2e298"),
    ("abc", "5", "bd43f1e7"), ("0", "1", "system_id"), ("0", "99", "system_id"), ("0", None, "unknown_id"),
    (None, "5", "unknown_id"), ("196", "42", "19ba0b73"), ("226", "453", "19ba0b73"),
]

NAMES = [
    (None, "Квартира", None), ("  ", "Объект", None), ("ООО Ромашка", " КВАРТИРА ", "Частное лицо"),
    ("ИП Петров П.П.", "МХИГ", "Частное лицо"), ("ИП Петров", "Объект", "ИП"),
    ("Муниципальный архив", "Объект", "ИП"), ("Магазин Петров П.П.", "Объект", "ИП"),
    ("Петров П. П.", None, "Физическое лицо"), ("Ёлкина-Белова А.Ё.", "Объект", "Физическое лицо"),
    ("Магомедов А.А.", "Объект", "ИП"), (" ООО Ромашка ", "Объект", "ООО Ромашка"),
    ("Петров Пётр Петрович", "Объект", "Петров Пётр Петрович"), ("ПЕТРОВ П.П.", "Объект", "ПЕТРОВ П.П."),
    ("П.П. Петров", "Объект", "П.П. Петров"),
    # tabs and no-break spaces count as white space
    ("\tООО Ромашка ", "Объект", "ООО Ромашка"), (" \t", "Объект", None),
]

ADDRESSES = [
    (None, "Объект", None, None), ("  ", "Объект", "", None),
    ("г.Тверь,ул.Ленина,12", "Объект", "г. Тверь, ул. Ленина, 12", "г. Тверь, ул. Ленина"),
    ("г.Тверь,ул.Ленина,12", "Квартира", "г. Тверь, ул. Ленина, 12", "г. Тверь, ***"),
    ("c.Лесное  ул.Мира 5/2", "Объект", "с. Лесное ул. Мира 5/2", "с. Лесное, ул. Мира"),
    ("Г Тверь , пр. Победы (ТЦ)", None, "Г. Тверь, пр. Победы (ТЦ)", "Г. Тверь, пр. Победы"),
    ("г. Тверь, ул. 8 Марта 10", "Объект", "г. Тверь, ул. 8 Марта 10", "г. Тверь, ул. 8 Марта"),
    ("пос Мирный, 123", "Объект", "пос. Мирный, 123", "пос. Мирный, ***"),
    ("пос Мирный, 1234", "Объект", "пос. Мирный, 1234", "пос. Мирный, 1234"),
    ("г. Тверь,", "Объект", "г. Тверь,", "г. Тверь, ***"),
    ("Самара, ул. Мира 1", "Объект", "С. амара, ул. Мира 1", "С. амара, ул. Мира"),
    ("ст. Новая", "Объект", "с. т. Новая", "с. т. Новая, ***"),
    ("г. Тверь, ул. Мира д.5", "Объект", "г. Тверь, ул. Мира д. 5", "г. Тверь, ул. Мира д. 5"),
    ("г. Тверь кв.7", "Объект", "г. Тверь кв. 7", "г. Тверь, кв. 7"),
    ("ул. Мира 5, кв. 3", "Квартира", "ул. Мира 5, кв. 3", "ул. Мира 5, ***"),
    ("Тверь Мира 5", "МХИГ", "Тверь Мира 5", "Тверь Мира 5, ***"),
    ("г.Тверь,\tул.Мира 5", "Объект", "г. Тверь, ул. Мира 5", "г. Тверь, ул. Мира"),
]


def test_key_vectors(spark):
    df = spark.createDataFrame(KEYS, "g string, m string, expected string")
    got = df.select("expected", pseudonymize("g", "m", grp_is_text=True).alias("got")).collect()
    assert [r.got for r in got] == [r.expected for r in got]


def test_key_on_smallint_columns(spark):
    df = spark.createDataFrame([(1, 1), (12, 34), (0, 7), (None, 3), (5, None)], "g smallint, m smallint")
    got = [r[0] for r in df.select(pseudonymize("g", "m")).collect()]
    assert got == ["59510d91", "c269008f", "system_id", "unknown_id", "unknown_id"]


def test_key_length_and_salt_are_parameters(spark):
    df = spark.createDataFrame([(1, 1)], "g smallint, m smallint")
    long_key = df.select(pseudonymize("g", "m", length=16)).first()[0]
    salted = df.select(pseudonymize("g", "m", salt="pepper")).first()[0]
    assert len(long_key) == 16 and long_key.startswith("59510d91")
    assert salted != "59510d91" and len(salted) == 8


@pytest.mark.parametrize("name,category,expected", NAMES)
def test_name_vectors(spark, name, category, expected):
    df = spark.createDataFrame([(name, category)], "n string, c string")
    assert with_masked_name(df, "n", "c", "masked").first().masked == expected


def test_address_vectors(spark):
    df = spark.createDataFrame(ADDRESSES, "a string, c string, e3 string, e4 string")
    df = df.withColumn("g3", normalize_address(F.col("a")))
    rows = with_masked_address(df, "a", "c", "g4").collect()
    for r in rows:
        assert (r.g3, r.g4) == (r.e3, r.e4), r.a
