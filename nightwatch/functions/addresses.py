"""Normalisation and masking of free-text addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightwatch.functions.text import WS, collapse, is_residential, strip

# Settlement prefixes, in the order they are tried: village, settlement, town,
# hamlet, station, farmstead.  "ст" can never win because "с" comes first.
SETTLEMENT_PREFIXES = ("с", "пос", "г", "д", "ст", "х")

# Street-type abbreviations that start the street part: street, lane, avenue,
# boulevard, highway, square, embankment, flat.
STREET_MARKERS = ("ул", "пер", "пр", "бул", "ш", "пл", "наб", "кв")

HIDDEN = "***"


def normalize_address(address: Column) -> Column:
    """Tidy an address: Latin look-alikes, punctuation spacing, settlement prefix.

    NULL stays NULL and blank text becomes the empty string.  The prefix rule
    has no word boundary, so "Самара" becomes "С. амара", as the archive's
    earlier loads did.
    """
    s = strip(address)
    s = F.replace(s, F.lit("c."), F.lit("с."))
    s = F.replace(s, F.lit("C."), F.lit("С."))
    s = F.regexp_replace(s, rf"(?U){WS}*([.,:;]){WS}*", "$1 ")
    s = collapse(s)
    prefixes = "|".join(SETTLEMENT_PREFIXES)
    s = F.regexp_replace(s, rf"(?iU)^({prefixes})\.?{WS}*", "$1. ")
    return strip(s)


def with_masked_address(df: DataFrame, address: str, category: str, out: str) -> DataFrame:
    """Add column ``out``: ``address`` normalised, then cut to settlement and street, or settlement alone.

    The address splits once at its leftmost comma or at the leftmost white
    space before a street marker.  Homes keep only the settlement; other
    objects keep the street cut before its first number, bracket, quote or
    slash, when longer than three characters.  Numbers after a dot and in the
    settlement part survive, so the result is a pseudonym, not anonymous.

    The steps are projected as intermediate columns, so each regular
    expression appears once in the plan instead of being copied into every
    place that reads its result.
    """
    markers = "|".join(STREET_MARKERS)
    steps = (df.withColumn("__addr", collapse(strip(normalize_address(F.col(address)))))
             .withColumn("__parts", F.split(F.col("__addr"), rf"(?U){WS}+(?=(?:{markers})\.)|,", 2))
             .withColumn("__town", strip(F.get(F.col("__parts"), 0)))
             .withColumn("__tail", F.get(F.col("__parts"), 1))
             .withColumn("__street", _clean_street(F.col("__tail"))))
    hidden = F.concat(F.col("__town"), F.lit(", " + HIDDEN))
    masked = (F.when(F.col("__addr").isNull() | (F.length(F.col("__addr")) == 0), F.lit(None).cast("string"))
              .when(is_residential(F.col(category)), hidden)
              .when(F.col("__tail").isNotNull() & (F.length(F.col("__street")) > 3),
                    F.concat(F.col("__town"), F.lit(", "), F.col("__street")))
              .otherwise(hidden))
    return steps.withColumn(out, masked).drop("__addr", "__parts", "__town", "__tail", "__street")


def _clean_street(tail: Column) -> Column:
    """The street part: the tail up to its first comma, cut before its first number or bracket."""
    street = F.substring_index(strip(tail), ",", 1)
    street = strip(F.regexp_replace(street, rf"(?U)([А-Яа-яЁё]){WS}*[\d()\"'«»/\\].*$", "$1"))
    return strip(F.regexp_replace(street, rf"(?U)[,.\s\x{{1c}}-\x{{1f}}]+$", ""))
