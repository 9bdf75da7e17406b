"""String helpers with the split and number-format rules the jobs need."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def java_split(text: Column, sep: str) -> Column:
    """Split on a literal separator, dropping trailing empty tokens.

    Leading and inner empty tokens are kept, the empty string gives one empty
    token and a string made only of separators gives none; null gives null.
    ``'a,,b,,'`` -> ``['a', '', 'b']``, ``',a'`` -> ``['', 'a']``.
    """
    if len(sep) != 1:
        return split_tokens(text, F.lit(sep))
    # Splitting at a single fixed character needs no regular expression.
    stripped = F.rtrim(text, F.lit(sep))
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep if sep.isalnum() else f"\\{sep}", -1))
    )


def split_tokens(text: Column, sep: Column) -> Column:
    """``java_split`` with a separator chosen per row (a one-character column)."""
    escaped = F.concat(F.lit("\\Q"), sep, F.lit("\\E"))
    trailing = F.concat(F.lit("(?:"), escaped, F.lit(")++\\z"))
    stripped = F.regexp_replace(text, trailing, F.lit(""))
    return (
        F.when(text.isNull(), F.lit(None))
        .when(text == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, escaped, -1))
    )


def format_temp(temp: Column) -> Column:
    """Shortest decimal text of a double with at least one fractional digit.

    30.0 -> '30.0', -2.5 -> '-2.5', 40.4 -> '40.4'. Values that Spark would
    print in scientific notation are written out: 1.5E-4 -> '0.00015'.
    """
    plain = temp.cast("string")
    part = lambda i: F.regexp_extract(plain, r"^(-?)([0-9])[.]([0-9]+)E(-?[0-9]+)$", i)
    exponent = part(4).try_cast("int")
    digits = F.concat(part(2), F.regexp_replace(part(3), "^0$", ""))
    whole = F.rpad(digits, F.greatest(F.length(digits), exponent + 1), F.lit("0"))
    fraction = F.substring(whole, exponent + 2, F.length(whole))
    large = F.concat(F.substring(whole, F.lit(1), exponent + 1), F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(exponent.isNull(), plain).otherwise(F.concat(part(1), F.when(exponent >= 0, large).otherwise(small)))


def python_split(line: str | None, sep: str) -> list[str] | None:
    """Plain-Python version of ``java_split`` for tests and small helpers."""
    if line is None:
        return None
    if line == "":
        return [""]
    parts = line.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def caseless(text: str) -> str:
    """A form that two strings share if they differ in case or composed accents only (Unicode's canonical caseless matching)."""
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())


@F.pandas_udf(T.StringType())
def caseless_form(texts: pd.Series) -> pd.Series:
    """``caseless`` for a column without nulls; each different string of a batch is converted once."""
    codes, different = pd.factorize(texts)
    return pd.Series([caseless(t) for t in different], dtype=object).take(codes).reset_index(drop=True)
