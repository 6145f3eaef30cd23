"""Place name normalization for matching regardless of case, accents and extra spaces."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(column: str) -> Column:
    """Apply NFD normalization, strip combining marks, lowercase, and collapse and trim spaces.

    Spark has no built-in Unicode normalization, so this uses Arrow's vectorized string kernels.
    """

    @F.arrow_udf("string")
    def normalize(names: pa.Array) -> pa.Array:
        unaccented = pc.replace_substring_regex(
            pc.utf8_normalize(names, "NFD"), r"\p{M}+", ""
        )
        return pc.utf8_trim(
            pc.replace_substring_regex(pc.utf8_lower(unaccented), "  +", " "), " "
        )

    return normalize(column)
