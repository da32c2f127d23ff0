"""Tiling compares each required pair exactly once and skips all other pairs."""

import numpy as np

from talentlens.llm.tiles import map_tiles


def tile_counts(spark, size, unsettled):
    """Return the total cell count, largest tile size and number of pairs compared for one group."""
    nodes_df = spark.range(size).selectExpr(
        "0L AS group",
        "id AS node",
        "1 AS weight",
        f"id >= {unsettled} AS settled",
        "array(id) payload",
    )

    def match_all(left, right):
        return np.ones((len(left), len(right)), bool)

    def count_cells_and_pairs(tile):
        return [
            (
                tile.matches.size,
                int(tile.matches.sum()) // (1 + (tile.left is tile.right)),
            )
        ]

    counts_df = map_tiles(
        nodes_df, nodes_df.select("node", "payload"), match_all, count_cells_and_pairs
    )
    return counts_df.selectExpr("sum(node)", "max(node)", "sum(value)").first()


def test_compares_each_pair_once_in_bounded_tiles(spark, tiny_tiles):
    _, max_tile_size, num_pairs = tile_counts(spark, 100, unsettled=100)
    assert num_pairs == 100 * 99 // 2 and max_tile_size <= 20 * 20


def test_comparison_count_is_linear_in_settled_nodes(spark, tiny_tiles):
    num_cells, _, num_pairs = tile_counts(spark, 2000, unsettled=5)
    assert num_pairs == 5 * 4 // 2 + 5 * 1995 and num_cells == 5 * 2000
