"""Normalize titles for comparison regardless of case, whitespace, character width and Hangul composition."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
)


def normalize_title(title: Column) -> Column:
    """Normalize ``title`` to Unicode NFKC and lowercase it.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Apply it to distinct titles only.
    """

    @pandas_udf("string")
    def nfkc_lower(titles: pd.Series) -> pd.Series:
        return titles.str.normalize("NFKC").str.lower()

    return nfkc_lower(title)


def folded(title: Column) -> Column:
    """Return the key shared by all spelling variants: the normalized title with whitespace removed."""
    return regexp_replace(normalize_title(title), r"\p{IsWhite_Space}+", "")


def words(title: Column) -> Column:
    """Split the normalized title into distinct alphanumeric tokens."""
    return array_distinct(
        regexp_extract_all(normalize_title(title), lit(r"[\p{L}\p{N}]+"), 0)
    )
