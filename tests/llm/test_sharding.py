from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, with_clashing_columns
from wardcast.llm.sharding import (
    Node,
    assign_shards,
    build_uniform_tree,
    assign_slots,
    write_shards,
)

KEYS = np.arange(200_000, dtype=np.uint64)


def replace_node_weight(node, path, weight):
    if not path:
        return replace(node, weight=weight)
    children = list(node.children)
    children[path[0]] = replace_node_weight(children[path[0]], path[1:], weight)
    return replace(node, children=tuple(children))


@pytest.mark.parametrize("shards", [1, 7, 24])
def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(shards):
    before = build_uniform_tree(shards).place(KEYS)
    after = build_uniform_tree(shards + 1).place(KEYS)
    assert set(after[before != after]) == {shards}
    assert np.allclose(np.bincount(after) / len(KEYS), 1 / (shards + 1), rtol=0.05)


def test_weight_change_moves_rows_only_within_parent_node():
    tree = build_uniform_tree(24, regions=2, racks=3, bays=4)
    before = tree.place(KEYS)

    after_bay_increase = replace_node_weight(tree, [0, 0, 0], 3.0).place(KEYS)
    assert set(after_bay_increase[before != after_bay_increase]) == {0}
    assert set(before[before != after_bay_increase]) == {6, 12, 18}
    assert np.mean(after_bay_increase == 0) == pytest.approx(
        1 / 2 * 1 / 3 * 3 / 6, rel=0.05
    )

    after_rack_decrease = replace_node_weight(tree, [1, 0], 0.5).place(KEYS)
    assert set(before[before != after_rack_decrease] % 6) == {1}
    assert set(after_rack_decrease[before != after_rack_decrease] % 6) == {3, 5}


def test_invalid_trees_raise_value_error():
    for invalid_call in (
        lambda: build_uniform_tree(65),
        lambda: Node("a", 0.0),
        lambda: Node("a").place(KEYS),
    ):
        with pytest.raises(ValueError):
            invalid_call()


def test_slots_are_contiguous_and_independent_of_partitioning_on_edge_cases(spark):
    rows = [(n, f"text {n}") for n in range(300)] + [
        (None, f"text {n}") for n in range(100)
    ]
    rows += [(7, "twin")] * 100 + [(8, None), (9, ""), (10, "long " * 200_000)]
    docs = with_clashing_columns(
        documents(spark, rows), "shard", "slot", "_part", "n", "first"
    )
    single_partition_df, multi_partition_df = (
        assign_slots(assign_shards(docs.repartition(n), build_uniform_tree(3)))
        for n in (1, 5)
    )
    assignments = collect_sorted_rows(
        single_partition_df, "shard", "slot", "doc_id", "text", "_part"
    )
    assert assignments == collect_sorted_rows(
        multi_partition_df, "shard", "slot", "doc_id", "text", "_part"
    )
    assert Counter(row[2:4] for row in assignments) == Counter(rows)
    shard_sizes = Counter(row[0] for row in assignments)
    assert {row[:2] for row in assignments} == {
        (s, n) for s in range(3) for n in range(shard_sizes[s])
    }


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(
        documents(spark, [(n, "x") for n in range(50)]),
        build_uniform_tree(2),
        str(tmp_path / "out"),
    )
    assert (
        sum(
            spark.read.parquet(str(tmp_path / f"out/shard={n}")).count() for n in (0, 1)
        )
        == 50
    )


def test_empty_input(spark):
    assert (
        assign_slots(
            assign_shards(documents(spark, []), build_uniform_tree(3))
        ).collect()
        == []
    )
