"""Masking of object names that identify private persons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightwatch.functions.text import WS, is_residential, strip

PRIVATE_RESIDENT = "Частное лицо"     # label for anyone living at a residential object
SOLE_TRADER = "ИП"                    # label for a sole trader
INDIVIDUAL = "Физическое лицо"        # label for a private individual
MASK_LABELS = (PRIVATE_RESIDENT, SOLE_TRADER, INDIVIDUAL)

# A surname with two initials, case-sensitive: "Петров П.П.", "Ёлкина-Белова А. Ё.".
SURNAME_WITH_INITIALS = rf"(?U)[А-ЯЁ][а-яё\-]+{WS}+[А-ЯЁ]\.{WS}*[А-ЯЁ]\."

# Substrings of the lowercased name that mark a business next to a person's name.
BUSINESS_MARKERS = ("ип", "ао", "пао", "аптек", "магазин", "маг", "торг", "строй", "сервис",
                    "авто", "кафе", "ресто", "гостин", "склад", "управл", "помещен", "школ",
                    "больн", "мбоу", "гос", "ооо")

SOLE_TRADER_TOKEN = "ип"


MARKER_PATTERN = "|".join(BUSINESS_MARKERS)


def _masked(s: Column, low: Column, category: Column) -> Column:
    person = s.rlike(SURNAME_WITH_INITIALS)
    return (F.when(s.isNull() | (F.length(s) == 0), F.lit(None).cast("string"))
            .when(is_residential(category), F.lit(PRIVATE_RESIDENT))
            .when(low.contains(SOLE_TRADER_TOKEN), F.lit(SOLE_TRADER))
            .when(person & low.rlike(MARKER_PATTERN), F.lit(SOLE_TRADER))
            .when(person, F.lit(INDIVIDUAL))
            .otherwise(s))


def with_masked_name(df: DataFrame, name: str, category: str, out: str) -> DataFrame:
    """Add column ``out``: the masked object name; the first rule wins.

    NULL or blank gives NULL; a residential category gives the resident
    label; ``ип`` anywhere in the lowercased name gives the sole-trader label;
    a surname with initials next to a business marker also gives it; a surname
    with initials alone gives the individual label; anything else is kept,
    stripped.  Markers match inside words, so the rule over-masks on purpose.
    The stripped and lowercased name is projected once, not copied per rule.
    """
    steps = df.withColumn("__name", strip(F.col(name))).withColumn("__low", F.lower(F.col("__name")))
    return steps.withColumn(out, _masked(F.col("__name"), F.col("__low"), F.col(category))).drop("__name", "__low")
