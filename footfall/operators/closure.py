"""Expected visit counts between all pairs of states in a Markov chain, computed on a tiled matrix.

Uses the block form of Kleene's algorithm: each iteration allows paths through one more block of states and
updates every tile independently. The result is exact for paths of any length, and all-zero tiles are not stored.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, lit

from footfall.session import get_shuffle_partitions
from footfall.workspace import ship_library, table_snapshot

TILE_SIZE = 256

_TILE_SCHEMA = "row long, column long, cells array<struct<cell: long, weight: double>>"


def fundamental_matrix(transitions: np.ndarray) -> np.ndarray:
    """Sum all powers of ``transitions``. Only non-negative terms are added, so unreachable states get exactly 0."""
    if len(transitions) == 1:
        return 1 / (1 - transitions)
    half = len(transitions) // 2
    first = fundamental_matrix(transitions[:half, :half])
    outbound = first @ transitions[:half, half:]
    inbound = transitions[half:, :half] @ first
    second = fundamental_matrix(
        transitions[half:, half:] + transitions[half:, :half] @ outbound
    )
    return np.block(
        [
            [first + outbound @ second @ inbound, outbound @ second],
            [second @ inbound, second],
        ]
    )


def expected_arrivals(transitions: DataFrame, num_states: int) -> DataFrame:
    """Compute the expected ``arrivals`` at each ``target`` reachable from each ``origin``, excluding the initial visit.

    ``transitions`` holds one probability (``chance``) per origin and target, with states numbered from 0 to
    ``num_states`` - 1. Every random walk must terminate with probability 1.
    """
    ship_library(transitions.sparkSession)
    num_blocks = math.ceil(num_states / TILE_SIZE)
    num_partitions = get_shuffle_partitions(transitions.sparkSession)
    cell = expr(
        f"struct(bigint(origin % {TILE_SIZE} * {TILE_SIZE} + target % {TILE_SIZE}) AS cell, chance AS weight)"
    )
    tiles = transitions.groupBy(
        expr(f"origin DIV {TILE_SIZE} AS row"),
        expr(f"target DIV {TILE_SIZE} AS column"),
    )
    tiles = table_snapshot(tiles.agg(collect_list(cell).alias("cells"))).frame
    for pivot in range(num_blocks):
        # Replicate each pivot-row tile to its whole column, and each pivot-column tile to its whole row.
        replicated = tiles
        for axis in ("row", "column"):
            destinations = (
                f"if({axis} = {pivot}, sequence(0L, {num_blocks - 1}), array({axis}))"
            )
            replicated = replicated.selectExpr(
                "*", f"explode({destinations}) AS to_{axis}"
            )
        assigned = replicated.withColumn(
            "task", expr(f"int((to_row * {num_blocks} + to_column) % {num_partitions})")
        )
        partitioned = assigned.withColumn("pivot", lit(pivot)).repartitionById(
            num_partitions, "task"
        )
        tiles = table_snapshot(
            partitioned.groupBy("task", "to_row", "to_column").applyInArrow(
                _update_tile_via_pivot, _TILE_SCHEMA
            )
        ).frame
    return tiles.selectExpr("row", "column", "inline(cells)").selectExpr(
        f"row * {TILE_SIZE} + cell DIV {TILE_SIZE} AS origin",
        f"column * {TILE_SIZE} + cell % {TILE_SIZE} AS target",
        "weight AS arrivals",
    )


def _update_tile_via_pivot(met: pa.Table) -> pa.Table:
    """Update one tile by adding the paths that pass through the pivot block, including loops within it."""
    row, column, pivot = (
        met[name][0].as_py() for name in ("to_row", "to_column", "pivot")
    )
    tiles = {
        (i, j): np.zeros((TILE_SIZE, TILE_SIZE))
        for i in (row, pivot)
        for j in (column, pivot)
    }
    for tile_key, cells in zip(
        zip(met["row"].to_pylist(), met["column"].to_pylist()), met["cells"]
    ):
        tiles[tile_key].flat[cells.values.field("cell").to_numpy()] = (
            cells.values.field("weight").to_numpy()
        )
    tile = (
        tiles[row, column]
        + tiles[row, pivot]
        @ fundamental_matrix(tiles[pivot, pivot])
        @ tiles[pivot, column]
    )
    nonzero_idx = np.flatnonzero(tile)
    cells = pa.StructArray.from_arrays(
        [nonzero_idx, tile.flat[nonzero_idx]], ["cell", "weight"]
    )
    result = pa.table(
        {
            "row": [row],
            "column": [column],
            "cells": pa.ListArray.from_arrays([0, len(cells)], cells),
        }
    )
    return result[: len(nonzero_idx)]
