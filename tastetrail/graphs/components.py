"""Connected components and household detection based on shared devices."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastetrail.functions.columns import named_exprs
from tastetrail.operators.joins import lookup_join
from tastetrail.operators.viewing import filter_contract_records
from tastetrail.storage.scratch import materialize, materialize_as_parquet


def device_groups(log: DataFrame) -> DataFrame:
    """Group contracts that are transitively connected by shared devices.

    Each contract on a device is linked only to the device's owner, its minimum contract ID, so
    the edge count grows linearly rather than quadratically with the contracts per device.
    """
    contract_devices = materialize_as_parquet(
        filter_contract_records(log)
        .selectExpr("contract", "nullif(mac, '') AS mac")
        .distinct()
    )
    known_devices = contract_devices.filter("mac IS NOT NULL")
    shared_devices = (
        known_devices.groupBy("mac")
        .agg(*named_exprs(owner="min(contract)", contracts="count(*)"))
        .filter("contracts > 1")
    )
    owner_edges = materialize_as_parquet(
        lookup_join(known_devices, shared_devices, "mac")
        .filter("contract <> owner")
        .select("contract", "owner")
    )
    # Attribute each device only to its owner to avoid double counting in the group total.
    device_counts = (
        contract_devices.selectExpr("contract", "int(mac IS NOT NULL) AS devices")
        .union(owner_edges.selectExpr("contract", "-1"))
        .groupBy("contract")
        .agg(*named_exprs(devices="sum(devices)"))
    )
    components = connected_components(owner_edges).toDF("contract", "component")
    members = materialize(
        device_counts.join(components, "contract", "left").withColumn(
            "component", F.coalesce("component", "contract")
        )
    )
    groups = members.groupBy("component").agg(
        *named_exprs(
            group_id="min(contract)",
            group_contracts="count(*)",
            group_devices="sum(devices)",
        )
    )
    return lookup_join(members, groups, "component").drop("component", "devices")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for an edge list with two columns of the same type.

    The component ID is an arbitrary member node. Each iteration shuffles the edges by node and
    contracts every bounded batch to one root per local component. Nodes in multiple local
    components create edges between their roots, which form the next iteration's graph. Roots are
    chosen by a reseeded hash, which shrinks even a long chain by a constant factor, so the number
    of iterations is logarithmic. A high-degree node may be split across any number of tasks.
    """
    levels = []
    for seed in count():
        local_components = materialize_as_parquet(
            _find_local_components(edges.toDF("node", "neighbour"), seed)
        )
        parents = local_components.groupBy("node").agg(
            *named_exprs(component="min(root)", last="max(root)")
        )
        levels.append(parents.drop("last"))
        boundary_nodes = parents.filter("component <> last")
        if boundary_nodes.isEmpty():
            break
        root_edges = lookup_join(local_components, boundary_nodes, "node").filter(
            "root <> component"
        )
        edges = root_edges.select("root", "component").distinct()
    components = levels.pop()
    for parents in reversed(levels):
        joined = lookup_join(
            parents, components.toDF("component", "merged"), "component", "left"
        )
        components = joined.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return components


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["node"].dataType.simpleString()
    symmetric_edges = edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    return (
        symmetric_edges.hint("rebalance", "node")
        .sortWithinPartitions("node")
        .selectExpr("*", f"xxhash64({seed}, node)", f"xxhash64({seed}, neighbour)")
        .mapInArrow(_roots_per_batch, f"node {node_type}, root {node_type}")
    )


def _roots_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a batch to the node with the lowest hash in its local component."""
    for batch in batches:
        endpoints = pa.concat_arrays(batch.columns[:2]).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), np.int64)
        hashes[codes] = pa.concat_arrays(batch.columns[2:]).to_numpy()
        hash_order = np.argsort(hashes)
        nodes = endpoints.dictionary.take(hash_order)
        left, right = np.split(np.argsort(hash_order)[codes], 2)
        roots = nodes.take(find_component_roots(left, right, len(nodes)))
        yield pa.record_batch({"node": nodes, "root": roots})


def find_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the lowest node ID in the component of each node ``0 .. n_nodes - 1``."""
    root = np.arange(n_nodes)
    while (root[left] != root[right]).any():
        low, high = np.sort([root[left], root[right]], axis=0)
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    return root
