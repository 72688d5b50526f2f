"""Solve ``value = 1 + inflow`` on a weighted graph by iterated block matrix-vector multiplication.

Each step shuffles one row of arrays per pair of node blocks instead of one row per edge. Most
steps send only single-precision deltas. The last step of each pass sends the full values, which
corrects the accumulated rounding error and gives the residual for the convergence check.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from routeloom.scale.skew import salted_join
from routeloom.scale.workspace import (
    release_materialized,
    materialize,
    materialize_measured,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A node's offset within its block must fit in a smallint.
BLOCK_OFFSET_BITS = 15

# Blocks with more edges than this (e.g. around a hub node) are split across tasks to limit skew.
LINKS_PER_SLICE = 500_000


def run_power_iteration(
    nodes: DataFrame,
    edges: DataFrame,
    start: float,
    tolerance: float,
    steps_per_pass: int,
) -> DataFrame:
    """Iterate until convergence and return each ``node`` with its ``value``.

    Iteration stops when a step's total absolute change is at most ``tolerance`` times the sum of
    all values. ``nodes`` must be materialized, with IDs from ``monotonically_increasing_id``. The
    inflow of a ``to_node`` is the sum, over its incoming ``edges``, of the source ``node`` value
    times the edge ``weight``.
    """
    edges, edge_count = materialize_measured(edges, F.count("*"))
    nodes_per_slice = LINKS_PER_SLICE * nodes.count() // max(edge_count, 1)
    bits = min((nodes_per_slice // 2).bit_length(), BLOCK_OFFSET_BITS)
    blocks = materialize(_build_blocks(nodes, edges, bits))
    tiles = materialize(_build_edge_tiles(edges, blocks, bits))
    state = blocks.select(
        "block",
        "slices",
        F.array_repeat(F.lit(start), "size").alias("values"),
        F.array().cast("array<smallint>").alias("places"),
        F.array().cast("array<double>").alias("amounts"),
    )
    within_tolerance = F.coalesce(
        F.sum("change") <= tolerance * F.sum("total"), F.lit(True)
    )
    converged, has_deltas = False, False
    while not converged:
        previous_state = state
        for step in range(1, steps_per_pass + 1):
            state = _step(
                state, tiles, in_full=step == steps_per_pass or not has_deltas
            )
            has_deltas = True
        aggregated_state = _group_by_slice(state).applyInArrow(
            lambda messages: _gather_messages(messages),
            f"{_build_message_sql('double')}, change double, total double",
        )
        state, converged = materialize_measured(aggregated_state, within_tolerance)
        release_materialized(previous_state)
    release_materialized(edges, blocks, tiles)
    values = F.posexplode(
        F.zip_with("values", "amounts", lambda value, delta: value + delta)
    )
    return (
        state.where(F.array_contains("slices", 0))
        .select("block", values.alias("place", "value"))
        .select((F.shiftleft("block", bits) + F.col("place")).alias("node"), "value")
    )


def _build_blocks(nodes: DataFrame, edges: DataFrame, bits: int) -> DataFrame:
    """Return each ``block`` with its node count (``size``) and slice IDs (``slices``)."""
    last_slice = (F.count("to_node") / LINKS_PER_SLICE).cast("int")
    return (
        edges.unionByName(nodes.select("node"), allowMissingColumns=True)
        .groupBy(F.shiftright("node", bits).alias("block"))
        .agg(
            F.count_if(F.isnull("to_node")).cast("int").alias("size"),
            F.sequence(F.lit(0), last_slice).alias("slices"),
        )
    )


def _build_edge_tiles(edges: DataFrame, blocks: DataFrame, bits: int) -> DataFrame:
    """Group edges by source block, slice and target block into arrays sorted by target."""

    def get_offset(node_column: str) -> Column:
        return (F.col(node_column) % 2**bits).cast("smallint")

    edge = F.struct(
        get_offset("to_node").alias("targets"),
        get_offset("node").alias("sources"),
        "weight",
    )
    edges_with_slices = salted_join(
        edges.withColumn("block", F.shiftright("node", bits)), blocks, "block"
    )
    tiles = edges_with_slices.groupBy(
        "block",
        F.pmod(F.xxhash64("to_node"), F.size("slices")).cast("int").alias("slice"),
        F.shiftright("to_node", bits).alias("to_block"),
    ).agg(F.sort_array(F.collect_list(edge)).alias("links"))
    return tiles.select(
        "block", "slice", "to_block", "links.targets", "links.sources", "links.weight"
    ).join(blocks.selectExpr("block AS to_block", "slices AS to_slices"), "to_block")


def _build_message_sql(amount_type: str) -> str:
    """Return the DDL schema for messages sent to a block's ``slices``.

    A message holds the block's current ``values`` and the ``amounts`` to add at the offsets in
    ``places``.
    """
    return (
        "block bigint, slices array<int>, values array<double>, "
        f"places array<smallint>, amounts array<{amount_type}>"
    )


def _group_by_slice(messages: DataFrame) -> GroupedData:
    exploded_messages = messages.select(
        "block", F.explode("slices").alias("slice"), "values", "places", "amounts"
    )
    return exploded_messages.groupBy("block", "slice")


def _step(messages: DataFrame, tiles: DataFrame, in_full: bool) -> DataFrame:
    cogrouped = _group_by_slice(messages).cogroup(
        tiles.toDF(*tiles.columns).groupBy("block", "slice")
    )
    return cogrouped.applyInArrow(
        lambda slice_messages, slice_tiles: _scatter_messages(
            slice_messages, slice_tiles, in_full
        ),
        _build_message_sql("double" if in_full else "float"),
    )


def _scatter_messages(messages: pa.Table, tiles: pa.Table, in_full: bool) -> pa.Table:
    previous_values, deltas = _sum_messages(messages)
    values = previous_values + deltas
    dtype = np.float64 if in_full else np.float32
    contributions = (values if in_full else deltas)[
        _flatten_to_numpy(tiles["sources"])
    ] * _flatten_to_numpy(tiles["weight"])
    tile_indices = pc.list_parent_indices(tiles["targets"]).to_numpy()
    targets = _flatten_to_numpy(tiles["targets"])
    group_starts = np.flatnonzero(
        np.diff(tile_indices, prepend=-1) | np.diff(targets, prepend=-1)
    )
    amounts = np.add.reduceat(contributions, group_starts).astype(dtype)
    list_offsets = pa.array(
        np.searchsorted(tile_indices[group_starts], np.arange(len(tiles) + 1)),
        pa.int32(),
    )
    outgoing_messages = {
        "block": tiles["to_block"],
        "slices": tiles["to_slices"],
        "values": pa.nulls(len(tiles), pa.list_(pa.float64())),
        "places": pa.ListArray.from_arrays(list_offsets, targets[group_starts]),
        "amounts": pa.ListArray.from_arrays(list_offsets, amounts),
    }
    # A full update replaces the current value, whereas a delta update adds to it.
    state_row = _build_state_row(
        messages, values, 1 - values if in_full else np.zeros(0, dtype)
    )
    return pa.concat_tables(
        [state_row, pa.table(outgoing_messages).cast(state_row.schema)]
    )


def _gather_messages(messages: pa.Table) -> pa.Table:
    """Merge a slice's messages into one row with its absolute ``change`` and new ``total``.

    Only slice 0 reports these metrics, to avoid double-counting a block.
    """
    previous_values, deltas = _sum_messages(messages)
    is_first_slice = messages["slice"][0].as_py() == 0
    return (
        _build_state_row(messages, previous_values, deltas)
        .append_column("change", [[is_first_slice * np.abs(deltas).sum()]])
        .append_column("total", [[is_first_slice * (previous_values + deltas).sum()]])
    )


def _sum_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = _flatten_to_numpy(messages["values"])
    return values, np.bincount(
        _flatten_to_numpy(messages["places"]),
        _flatten_to_numpy(messages["amounts"]),
        len(values),
    )


def _build_state_row(
    messages: pa.Table, values: np.ndarray, amounts: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "block": messages["block"][:1],
            "slices": [messages["slice"][:1].to_numpy()],
            "values": [values],
            "places": [np.arange(len(amounts)).astype(np.int16)],
            "amounts": [amounts],
        }
    )


def _flatten_to_numpy(list_array: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy()
