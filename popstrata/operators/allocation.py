"""Apportionment and raking: adjust values so that they sum to given totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from popstrata.operators.groups import with_group_stats
from popstrata.operators.lookup import lookup_join
from popstrata.operators.ordered import with_rank
from popstrata.workspace import checkpoint, spill

# Wide enough for the product of two 19-digit numbers.
_INTEGER_DECIMAL_TYPE = "decimal(38, 0)"
# Values whose logarithms are this close can be summed as doubles without overflow or underflow.
_LOG_RANGE = 500


def apportion(
    df: DataFrame,
    group_cols: Sequence[str],
    *,
    weight: str,
    total: str,
    tie_break: str,
    result: str,
) -> DataFrame:
    """Allocate each group's integer ``total`` by integer weights (largest remainder method).

    Each row gets the floor of its quota. Leftover units go one per row to the largest remainders,
    with ties broken by ascending ``tie_break``. The arithmetic is exact. Groups without a positive
    total weight are dropped.
    """
    decimal_weight = F.col(weight).cast(_INTEGER_DECIMAL_TYPE)
    product = decimal_weight * F.col(total).cast(_INTEGER_DECIMAL_TYPE)
    quotas = (
        with_group_stats(
            checkpoint(df), group_cols, {"_weights": F.sum(decimal_weight)}
        )
        .filter(F.col("_weights") > 0)
        .withColumns(
            {
                "_floor": F.call_function("div", product, F.col("_weights")),
                "_remainder": product % F.col("_weights"),
            }
        )
        .drop("_weights")
    )
    ranked = with_rank(
        quotas,
        group_cols,
        {"_remainder": F.desc, tie_break: F.asc},
        rank="_turn",
        totals={"_floors": F.col("_floor")},
    )
    rounds_up = F.col("_turn") <= F.col(total) - F.col("_floors")
    allocation = F.col("_floor") + rounds_up.cast("long")
    return ranked.select(*df.columns, allocation.alias(result))


def rake(
    cells: DataFrame, *, block: str, value: str, margins: Mapping[str, str], sweeps: int
) -> DataFrame:
    """Fit positive values to their margins by iterative proportional fitting.

    ``margins`` maps two key columns to their target columns. Each of the ``sweeps`` iterations
    scales the cells sharing ``block`` and the first key to sum to that key's target, then does the
    same for the second key. The first key must be non-null and low-cardinality, such as age bands.

    The cells are materialized once and not shuffled again. Each iteration scans them to update one
    scale factor per block and first key. It works in log space to avoid overflow and underflow.
    """
    (first_key, first_target), (second_key, second_target) = margins.items()
    grouped_cells = spill(
        cells.groupBy(block, second_key).agg(
            F.collect_list(F.struct(*cells.columns)).alias("_cells")
        )
    )
    log_factor = F.col("_factors")[F.col(first_key)]
    log_offset = F.col("_level")
    scaled_logs = F.transform(
        "_cells", lambda cell: F.log(cell[value]) + F.col("_factors")[cell[first_key]]
    )
    log_share = F.log(value) + log_factor - F.col("_log_sum")

    fitted = grouped_cells.select(F.inline("_cells"))
    log_cols = {"_log": F.log(value), "_factor": F.lit(0.0)}
    result = F.col(value)
    for _ in range(sweeps):
        factors = (
            fitted.withColumns(log_cols)
            .withColumn("_level", F.rint(F.col("_log") / _LOG_RANGE) * _LOG_RANGE)
            .groupBy(block, first_key, "_level")
            .agg(
                (log_offset + F.log(F.sum(F.exp(F.col("_log") - log_offset)))).alias(
                    "_part"
                ),
                F.max(F.col("_factor") + F.log(first_target)).alias("_aim"),
            )
            .groupBy(block, first_key)
            .agg(
                (F.max("_aim") - _log_sum_exp(F.collect_list("_part"))).alias("_factor")
            )
            .groupBy(block)
            .agg(
                F.map_from_entries(
                    F.collect_list(F.struct(first_key, "_factor"))
                ).alias("_factors")
            )
        )
        fitted = (
            lookup_join(grouped_cells, factors, [block])
            .withColumn("_log_sum", _log_sum_exp(scaled_logs))
            .select("_factors", "_log_sum", F.inline("_cells"))
        )
        log_cols = {"_log": log_share + F.log(second_target), "_factor": log_factor}
        result = F.exp(log_share) * F.col(second_target)
    return fitted.withColumn(value, result).select(*cells.columns)


def _log_sum_exp(log_values: Column) -> Column:
    """Compute a numerically stable ``log(sum(exp(x)))`` over the ``log_values`` array."""

    def log_add_exp(acc: Column, x: Column) -> Column:
        return F.greatest(acc, x) + F.log1p(F.exp(-F.abs(acc - x)))

    return F.aggregate(log_values, F.lit(float("-inf")), log_add_exp)
