"""Text normalisation used by the cleaners and the spelling reports."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and inner spaces stay."""
    return F.trim(_col(c))


def remove_spaces(c: Column | str) -> Column:
    """Remove every U+0020, inner ones included; other whitespace stays."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))


@F.pandas_udf(T.StringType())
def folded(s: pd.Series) -> pd.Series:
    """Case-folded Unicode NFC form (composed accents), one Arrow batch at a time."""
    return s.map(lambda v: unicodedata.normalize("NFC", unicodedata.normalize("NFC", v).casefold()) if isinstance(v, str) else v)


def city_key(c: Column | str) -> Column:
    """Spelling-insensitive key of a city name.

    Unicode NFC form, case-folded, every run of whitespace made one space and
    outer whitespace removed, so composed and decomposed accents, case and
    spacing no longer tell two spellings apart.
    """
    squeezed = F.regexp_replace(folded(_col(c)), r"\s+", " ")
    return F.regexp_replace(squeezed, r"^ | $", "")
