"""Normal form of free text, for matching searches that differ only in case, width or spaces.

Spark SQL has no Unicode normalisation function, so the normal form is a
vectorised pandas UDF. Callers apply it to distinct values only (a handful of
search terms per query), never to every log line.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_form_text(text: str | None) -> str | None:
    """NFKC, then lower case, then white-space runs made one space and trimmed."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).lower()
    return " ".join(folded.split())


def normal_form(text: str | Column) -> Column:
    """Column of :func:`normal_form_text` of each value.

    The UDF body is defined here, self-contained, so it is shipped to the
    Python workers by value and does not need this package installed there.
    """

    def normalize(texts: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(s):
            if s is None:
                return None
            return " ".join(ud.normalize("NFKC", s).lower().split())

        return texts.map(one)

    udf = F.pandas_udf(normalize, "string")
    return udf(F.col(text) if isinstance(text, str) else text)
