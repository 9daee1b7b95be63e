"""Code and label normalisation: site keys, canonical bands, folded text."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def site_key(col: Column | str) -> Column:
    """Site identifier as a join key: trimmed and upper-cased."""
    return F.upper(F.trim(_c(col)))


def canonical_band(band: Column | str, tech: Column | str) -> Column:
    """Canonical band label from a raw spelling.

    The frequency is the digits of the raw label; 3G bands take 'U', 4G at
    2300 MHz (TDD) takes 'T', every other band takes 'L'. No digits gives null.
    """
    digits = F.regexp_replace(_c(band), r"[^0-9]", "")
    t = _c(tech)
    return (
        F.when(digits == "", F.lit(None).cast("string"))
        .when(t == "3G", F.concat(F.lit("U"), digits))
        .when((t == "4G") & (digits == "2300"), F.concat(F.lit("T"), digits))
        .otherwise(F.concat(F.lit("L"), digits))
    )


@F.pandas_udf(StringType())
def strip_accents(texts: pd.Series) -> pd.Series:
    """Base letters of any script: compatibility decomposition (NFKD) without combining marks.

    Meant for columns of few distinct values, such as the names of provinces.
    """

    def fold(text: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))

    return texts.map(fold, na_action="ignore")


def fold_text(col: Column | str) -> Column:
    """Accent-folded, trimmed, single-spaced, upper-cased key for free text such as provinces."""
    return F.upper(F.trim(F.regexp_replace(strip_accents(_c(col)), r"(?U)\s+", " ")))


def round_to_base(col: Column | str, base: float = 50.0) -> Column:
    """Nearest multiple of ``base``, halves to even."""
    return F.bround(_c(col) / F.lit(base), 0) * F.lit(base)
