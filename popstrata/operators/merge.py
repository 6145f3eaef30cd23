"""Merge changes by keeping the latest record per key.

The latest record is selected with a max aggregate, so ordering, batching and duplicate changes do
not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key, ordered by ``order_cols``. Nulls sort as oldest.

    Each of ``max_cols`` takes its maximum over all the key's rows, including superseded ones.
    Unlike a window, the aggregate reduces a hot key to one row per task before the shuffle.
    """
    payload_cols = [
        name for name in df.columns if name not in (*keys, *order_cols, *max_cols)
    ]
    latest_record = F.max(F.struct(*order_cols, *payload_cols)).alias("_newest")
    return (
        df.groupBy(*keys)
        .agg(latest_record, *[F.max(name).alias(name) for name in max_cols])
        .select(*keys, "_newest.*", *max_cols)
        .select(*df.columns)
    )
