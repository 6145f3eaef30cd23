"""Year-over-year population trends by territory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from popstrata.functions.cells import extract_region_code, format_year
from popstrata.operators.groups import with_group_stats
from popstrata.operators.ordered import with_rank
from popstrata.operators.series import unpack, collect_series, explode_with_neighbours
from popstrata.plans.layers.gold import TOP_RANKS
from popstrata.plans.views import (
    build_year_calendar,
    read_packed_estimates,
    read_series,
    with_year_label,
)
from popstrata.workspace import checkpoint, measure, shuffle_partitions

# Inclusive lower bound of each population size class, also used as its label.
SIZE_CLASSES = (0, 5_000, 10_000, 20_000, 50_000, 100_000, 500_000)
NO_CLASS = -1

# A packed row has at most ten estimates, so a task looks up no more than about 200,000 ranks.
_PACKED_ROWS_PER_BUCKET = 20_000


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all territories per year and report rank changes and top-ten entries and exits.

    Returns one row per estimate, compared with the previous published year. ``previous_ranking``
    is null if the territory has no estimate for that year.

    Rank depends only on year and population, so territories are hash-bucketed before unpacking
    and only a narrow projection is shuffled for ranking, then joined back.
    """
    measured = measure(read_packed_estimates(spark, data_dir))
    num_buckets = max(
        shuffle_partitions(spark), 1 + measured.row_count // _PACKED_ROWS_PER_BUCKET
    )
    packed = measured.frame.withColumn(
        "bucket", F.pmod(F.hash("Cod_UF"), F.lit(num_buckets))
    )
    estimates = unpack(
        packed.repartitionById(num_buckets, "bucket"), {"values": "Populacao"}
    )
    rank_keys = unpack(packed, {"values": "Populacao"}).select(
        "year", "Populacao", "bucket"
    )
    ranks = _rank_by_bucket(rank_keys, num_buckets)
    # A territory has at most one estimate per four-digit year, so this window is always small.
    territory_window = Window.partitionBy("Cod_UF", "bucket").orderBy("year_index")
    has_previous_year = (
        F.lag("year_index").over(territory_window) == F.col("year_index") - 1
    )
    current_rank = F.col("Ranking")
    previous_rank = F.col("previous_ranking")
    top_ten_move = (
        F.when((current_rank <= TOP_RANKS) & (previous_rank <= TOP_RANKS), "stayed")
        .when(current_rank <= TOP_RANKS, "entered")
        .when(previous_rank <= TOP_RANKS, "left")
        .otherwise("outside")
    )
    return (
        estimates.join(ranks.hint("shuffle_hash"), rank_keys.columns, "left")
        .join(build_year_calendar(rank_keys), "year", "left")
        .withColumn(
            "previous_ranking",
            F.when(has_previous_year, F.lag(current_rank).over(territory_window)),
        )
        .select(
            format_year("year").alias("Ano"),
            "Cod_UF",
            "Populacao",
            current_rank,
            previous_rank,
        )
        .withColumns(
            {
                "places_gained": previous_rank - current_rank,
                "top_ten_move": top_ten_move,
            }
        )
    )


def _rank_by_bucket(rank_keys: DataFrame, num_buckets: int) -> DataFrame:
    """Return the distinct input rows with their national ``Ranking``, partitioned by ``bucket``."""
    # Within a sorted (year, bucket) run only the population varies, so the shuffle compresses well.
    sorted_keys = rank_keys.sortWithinPartitions(
        F.col("year").cast("long") * num_buckets + F.col("bucket")
    )
    ranked = with_rank(
        sorted_keys, ["year"], {"Populacao": F.desc}, rank="Ranking", like=rank_keys
    )
    return ranked.repartitionById(num_buckets, "bucket").distinct()


def yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each territory's annual growth since its previous estimate, and the regional mean.

    Estimates of zero are skipped. ``growth_factor`` is compounded annually across any gap, and
    ``regional_factor`` is its geometric mean per region and year.
    """
    positive_values = F.transform("values", lambda value: F.when(value > 0, value))
    positive_estimates = read_packed_estimates(spark, data_dir).withColumn(
        "values", positive_values
    )
    population = F.col("Populacao")
    previous_population = F.col("previous_value")
    years_apart = F.col("year") - F.col("previous_year")
    growth = (
        explode_with_neighbours(
            checkpoint(collect_series(positive_estimates, ["Cod_UF"])), "Populacao"
        )
        .filter(previous_population.isNotNull())
        .select(
            "Cod_UF",
            "year",
            population,
            years_apart.alias("years_apart"),
            (population - previous_population).alias("people_change"),
            F.pow(population / previous_population, 1 / years_apart).alias(
                "growth_factor"
            ),
            extract_region_code("Cod_UF").alias("region"),
        )
    )
    geometric_mean = {"regional_factor": F.exp(F.avg(F.ln("growth_factor")))}
    with_regional_mean = with_group_stats(growth, ["year", "region"], geometric_mean)
    return with_year_label(with_regional_mean).drop("region")


def series_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill all missing years between a territory's estimates by linear interpolation.

    Returns one row per calendar year from a territory's first estimate to its last. ``is_filled``
    flags the interpolated rows.
    """
    year = F.col("year")
    population = F.col("Populacao")
    step = F.col("step")
    years_to_next = F.coalesce(F.col("next_year") - year, F.lit(1))
    population_change = F.zeroifnull(F.col("next_value") - population)
    return (
        explode_with_neighbours(read_series(spark, data_dir), "Populacao")
        .withColumn("step", F.explode(F.sequence(F.lit(0), years_to_next - 1)))
        .select(
            "Cod_UF",
            format_year(year + step).alias("Ano"),
            (population + population_change * step / years_to_next).alias("Populacao"),
            (step > 0).alias("is_filled"),
        )
    )


def size_class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count territory size class transitions between consecutive published years.

    Returns one row per year and pair of classes. A territory that appears or disappears moves from
    or to ``NO_CLASS``, and its entire population counts towards ``people_change``.
    """
    packed = read_packed_estimates(spark, data_dir)
    has_previous_year = F.col("previous_year") == F.col("previous_published")
    is_retained = F.col("next_year").eqNullSafe(F.col("next_published"))
    previous_population = F.when(has_previous_year, F.col("previous_value"))
    exit_year = F.when(~is_retained, F.col("next_published"))
    # Emit a transition for each estimate, plus an exit if the next published year has no estimate.
    transition_cols = ["year", "previous_published", previous_population, "Populacao"]
    exit_cols = [exit_year, "year", "Populacao", F.lit(None).cast("double")]
    transitions = (
        explode_with_neighbours(collect_series(packed, ["Cod_UF"]), "Populacao")
        .join(build_year_calendar(unpack(packed, {})), "year", "left")
        .select(F.stack(F.lit(2), *transition_cols, *exit_cols))
        .toDF("year", "previous_year", "earlier", "later")
        .filter(F.isnotnull("year") & F.isnotnull("previous_year"))
    )
    transition_counts = transitions.groupBy(
        "year",
        "previous_year",
        size_class("earlier").alias("from_class"),
        size_class("later").alias("to_class"),
    ).agg(
        F.count("*").alias("territory_count"),
        F.sum(F.zeroifnull("later") - F.zeroifnull("earlier")).alias("people_change"),
    )
    return with_year_label(transition_counts).withColumn(
        "previous_year", format_year("previous_year")
    )


def size_class(population_col: str) -> Column:
    """Return the size class of a population, or ``NO_CLASS`` if it is null or negative."""
    cases = [
        F.when(F.col(population_col) >= bound, bound)
        for bound in reversed(SIZE_CLASSES)
    ]
    return F.coalesce(*cases, F.lit(NO_CLASS))
