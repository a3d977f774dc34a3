"""Tests that block size, which determines the cost of a pass, does not affect its results."""

import numpy as np

from stopwise.models import slots
from stopwise.models.blocks import coalesce_blocks
from stopwise.models.boosting import BoostedTrees


def test_coalesce_blocks_preserves_row_order():
    blocks = [{"x": np.arange(start, start + 10)} for start in range(0, 70, 10)]
    result = [block["x"].tolist() for block in coalesce_blocks(blocks, 240)]
    assert result == [list(range(30)), list(range(30, 60)), list(range(60, 70))]


def test_trees_are_independent_of_block_size(spark, monkeypatch):
    df = spark.range(20_000).selectExpr("id", "id % 97 AS a", "id % 89 AS b")
    df, learner = df.selectExpr("*", "string((a + b) div 70) AS y"), BoostedTrees(
        "y", "id", ["a", "b"]
    )
    monkeypatch.setattr(slots, "spread", lambda table, *_: table.coalesce(1))
    block_sizes = []
    binned_rows_cls = slots.BinnedRows

    def spy_binned_rows(session, blocks, *args):
        block_sizes.append(blocks.rdd.map(lambda block: len(block["label"])).collect())
        return binned_rows_cls(session, blocks, *args)

    def fit():
        model = learner.fit(df, {"max_depth": 4, "rounds": 2, "subsample": 0.8})
        return sorted(model.rounds.nodes.collect()), model.log

    monkeypatch.setattr(slots, "BinnedRows", spy_binned_rows)
    single_block_result = fit()
    monkeypatch.setattr(slots, "BLOCK_BYTES", 1)
    assert fit() == single_block_result and block_sizes == [[20_000], [10_000, 10_000]]
