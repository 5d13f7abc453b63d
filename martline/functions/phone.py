"""Phone number normalization for the cleaned Users table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalize_phone(df: DataFrame, column: str = "phone") -> DataFrame:
    """Split a free-form phone into ``cleaned_phone`` and ``country_code``.

    Only the ASCII digits 0-9 are kept. With 11 to 14 digits the number is the
    last ten and the country code the leading rest; any other count (a null
    phone included) gives two empty strings. Extension digits count like any
    other digit, so an extension shifts the split. Both columns are appended
    in that order, ``column`` is dropped and every row is kept.
    """
    digits = F.regexp_replace(F.col(column), "[^0-9]", "")
    n = F.length(digits)
    valid = n.between(11, 14)
    return df.withColumns(
        {
            "cleaned_phone": F.when(valid, F.right(digits, F.lit(10))).otherwise(F.lit("")),
            "country_code": F.when(valid, F.left(digits, n - 10)).otherwise(F.lit("")),
        }
    ).drop(column)
