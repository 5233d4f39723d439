"""Text cleaning as Spark column expressions."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java regex class of every Unicode white-space character, the ideographic
# space U+3000 included.
_WS = r"\p{IsWhite_Space}"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing ASCII spaces and ideographic spaces."""
    return F.btrim(col_of(c), F.lit(" 　"))


def strip_white(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col_of(c), rf"^{_WS}+|{_WS}+$", "")


def normalized_status(c: str | Column) -> Column:
    """Status label compared case-blind and without surrounding spaces."""
    return F.lower(strip_white(c))


def code_digits(c: str | Column) -> Column:
    """A code with every '-' and every white-space character removed."""
    return F.regexp_replace(col_of(c), rf"[{_WS}-]", "")


def first_char(c: str | Column) -> Column:
    """First Unicode code point of the text; '' for the empty string."""
    return F.substring(col_of(c), 1, 1)


def code_points(c: str | Column) -> Column:
    """Length in Unicode code points (Spark strings count code points)."""
    return F.char_length(col_of(c))


def _match_form(value: str | None) -> str | None:
    if value is None:
        return None
    return unicodedata.normalize("NFKC", value).strip().lower()


# Ship this module's code with the tasks that run its UDF, so executors need
# only pandas, not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def match_form(s: pd.Series) -> pd.Series:
    """Compatibility-normalised (NFKC), trimmed, lower-cased text.

    Spark has no Unicode normalisation built in, so this one step runs as an
    Arrow-batched pandas UDF. Callers apply it to distinct values only.
    """
    return s.map(_match_form)
