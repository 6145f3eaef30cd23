"""Propagate amounts through a history of dated splits, merges and transfers.

A *node* is a (code, year) pair with outgoing moves. A *route* is a weighted edge that sends a
fraction of a node's amount to the target code's next node, or to a null year if there is none.

Following routes one hop at a time would take an iteration per year of history. Composing them all
up front could produce the cross product of a hub's incoming and outgoing routes. Instead, only
routes of low-fan-out nodes are composed, by path doubling. Amounts are then propagated over the
remaining hops and aggregated at each hub.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from popstrata.operators.groups import with_group_stats
from popstrata.operators.lookup import lookup_join
from popstrata.workspace import MeasuredCheckpoint, checkpoint, measure

_SOURCE_KEYS = ["code", "year"]
_TARGET_KEYS = ["to_code", "to_year"]
# Only nodes with at most this many routes are composed, so the result has at most its square.
_FANOUT_THRESHOLD = 32


def carry_forward(amounts: DataFrame, moves: DataFrame) -> DataFrame:
    """Reallocate ``amounts`` (code, origin, amount) to their final codes after all ``moves``.

    A move (code, year, to_code, fraction) transfers a fraction of what the code held before that
    year; a retained fraction is a move to the same code. Only moves after an amount's ``origin``
    year apply to it. ``amounts`` and the result both have one row per code and origin.

    ``amounts`` is read twice, so codes that appear in no move pass through without a shuffle.
    """
    moves = checkpoint(moves)
    endpoints = F.stack(F.lit(2), "code", "year", "to_code", F.lit(None)).alias(
        "code", "year"
    )
    move_years = F.collect_set("year").alias("years")
    schedules = measure(moves.select(endpoints).groupBy("code").agg(move_years))
    routes = _build_routes(moves, schedules)

    is_pending = F.isnotnull("year")
    affected = lookup_join(amounts, schedules, ["code"], "inner")
    current = measure(
        affected.withColumn("year", _next_move_year("origin")).drop("years"), is_pending
    )
    completed = [current.frame.filter(~is_pending)]
    while current.flagged_count:
        current = measure(
            _advance_amounts(
                current.narrowed(current.frame.filter(is_pending)), routes
            ),
            flag=is_pending,
        )
        completed.append(current.frame.filter(~is_pending))
    final_amounts = reduce(DataFrame.unionByName, completed)
    reallocated = final_amounts.groupBy("code", "origin").agg(
        F.sum("amount").alias("amount")
    )
    return reallocated.unionByName(lookup_join(amounts, schedules, ["code"], "anti"))


def _next_move_year(year_col: str) -> Column:
    return F.array_min(F.filter("years", lambda move_year: move_year > F.col(year_col)))


def _advance_amounts(pending: MeasuredCheckpoint, routes: DataFrame) -> DataFrame:
    """Propagate pending amounts (at most one per node and origin year) one hop along the routes."""
    return (
        lookup_join(routes, pending, _SOURCE_KEYS, "inner")
        .groupBy(
            F.col("to_code").alias("code"), F.col("to_year").alias("year"), "origin"
        )
        .agg(F.sum(F.col("amount") * F.col("fraction")).alias("amount"))
    )


def _build_routes(moves: DataFrame, schedules: MeasuredCheckpoint) -> DataFrame:
    """Build the routes of all nodes, composing those of low-fan-out nodes as far as possible."""
    target_schedules = schedules.narrowed(
        schedules.frame.withColumnRenamed("code", "to_code")
    )
    direct = lookup_join(
        with_group_stats(moves, _SOURCE_KEYS, {"width": F.count("*")}),
        target_schedules,
        ["to_code"],
    )
    direct = direct.withColumn("to_year", _next_move_year("year")).drop("years")
    routes = measure(direct, flag=F.isnotnull("to_year"))
    high_fanout_parts = []
    while routes.flagged_count:
        high_fanout_parts.append(
            routes.frame.filter(F.col("width") > _FANOUT_THRESHOLD)
        )
        low_fanout_routes = routes.narrowed(
            routes.frame.filter(F.col("width") <= _FANOUT_THRESHOLD)
        )
        routes = measure(_extend_routes(low_fanout_routes), flag=F.col("can_grow"))
    parts = [
        part.select(*_SOURCE_KEYS, *_TARGET_KEYS, "fraction")
        for part in [*high_fanout_parts, routes.frame]
    ]
    return reduce(DataFrame.unionByName, parts)


def _extend_routes(routes: MeasuredCheckpoint) -> DataFrame:
    """Compose each route with its target's outgoing routes, if ``routes`` contains any."""
    hop = F.struct(*_TARGET_KEYS, "fraction")
    next_hops = routes.frame.select(*_SOURCE_KEYS, hop).toDF(*_TARGET_KEYS, "onward")
    destination = F.coalesce(
        "onward", F.struct(*_TARGET_KEYS, F.lit(1.0).alias("fraction"))
    )
    return (
        lookup_join(routes.frame, routes.narrowed(next_hops), _TARGET_KEYS)
        .repartition(*_SOURCE_KEYS)
        .groupBy(
            *_SOURCE_KEYS, *[destination[name].alias(name) for name in _TARGET_KEYS]
        )
        .agg(
            F.sum(F.col("fraction") * destination["fraction"]).alias("fraction"),
            F.bool_or(F.isnotnull("onward.to_year")).alias("can_grow"),
        )
        .withColumn("width", F.count("*").over(Window.partitionBy(*_SOURCE_KEYS)))
    )
