"""Normalisers for identity and place columns."""

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship the normalising function to Python workers by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGE_SPACE = r"^\s+|\s+$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def digits_only(c: Column) -> Column:
    """Keep only the ASCII digits of a value."""
    return F.regexp_replace(c, r"[^0-9]", "")


def cpf_digits(c: Column) -> Column:
    """The taxpayer number as 11 digits, whatever its punctuation; NULL when not exactly 11."""
    d = digits_only(c)
    return F.when(F.length(d) == 11, d)


def card_digits(c: Column) -> Column:
    """The card number with spaces and dashes removed, when that is 12 to 19 ASCII digits."""
    d = F.regexp_replace(c, r"[ \-]", "")
    return F.when(d.rlike(r"^[0-9]{12,19}$"), d)


def card_key(c: Column) -> Column:
    """A card value with spaces and dashes removed; NULL for NULL or empty."""
    d = F.regexp_replace(c, r"[ \-]", "")
    return F.when(F.length(d) > 0, d)


def normalize_state(c: Column) -> Column:
    """State code trimmed of white space and upper-cased; NULL stays NULL."""
    return F.upper(strip_space(c))


@F.pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def with_normalized_city(df: DataFrame, source: str = "cidade", target: str = "cidade_normalizada") -> DataFrame:
    """Append the city name in Unicode NFC, trimmed, inner spaces collapsed and lower-cased.

    Spark has no Unicode normalisation function, so NFC runs in Python, but only on the
    distinct raw spellings, which are few next to the rows. The mapping joins back on the raw
    value; adaptive execution broadcasts it when its measured size is small and shuffles
    otherwise. Blank and NULL names give NULL.
    """
    spellings = df.select(F.col(source).alias("_raw")).where(F.col("_raw").isNotNull()).distinct()
    cleaned = F.lower(F.regexp_replace(strip_space(_nfc(F.col("_raw"))), r"\s+", " "))
    mapping = spellings.select("_raw", F.nullif(cleaned, F.lit("")).alias(target))
    joined = df.join(mapping, df[source].eqNullSafe(mapping["_raw"]), "left")
    return joined.drop("_raw")
