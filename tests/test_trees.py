"""Boosted trees over binned features: few passes a round, exact medians."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from marketlens.models.boosting import MedianBoostRegressor
from marketlens.models.trees import Tree, bin_borders, binned_blocks, leaf_medians


def test_a_round_takes_one_pass_per_level_and_one_for_the_medians(spark):
    # Made-up rows for the test.
    rows = spark.createDataFrame(
        [(Vectors.dense(i % 17, i % 5), float(i % 17 + i % 3)) for i in range(300)], ["features", "label"])

    def jobs(rounds: int) -> int:
        group = f"boosting for {rounds} rounds"
        spark.sparkContext.setJobGroup(group, group)
        MedianBoostRegressor(maxIter=rounds, maxDepth=3).fit_stages(rows)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(7) - jobs(2) <= 5 * (3 + 1)


def test_leaf_medians_are_exact_for_large_leaves_and_ties(spark):
    draw = np.random.default_rng(1)
    blocks = [(draw.integers(0, 4, (n, 1)).astype(np.uint8), draw.normal(size=n).round(places) ** 3)
              for n, places in ((5000, 9), (3001, 1), (10, 0))]
    tree = Tree(np.array([0]), np.array([1]), np.zeros(1), np.zeros(2))
    found = leaf_medians(spark.sparkContext.parallelize(blocks, 3), tree, lambda block: block[1], 1)
    bins, values = np.concatenate([b[0][:, 0] for b in blocks]), np.concatenate([b[1] for b in blocks])
    for leaf, rows in enumerate((np.sort(values[bins <= 1]), np.sort(values[bins > 1]))):
        assert found[leaf] == rows[(len(rows) - 1) // 2]


def test_bins_part_few_values_exactly_and_many_evenly():
    few, many = bin_borders(np.stack([np.arange(3200) % 3, np.arange(3200)], axis=1).astype(float))
    assert few.tolist() == [0.5, 1.5]
    assert np.diff(np.searchsorted(np.arange(3200), many)).tolist() == [100] * 30


def test_small_tables_leave_cores_to_other_fits(spark):
    # Made-up rows for the test.
    rows = spark.range(60_000).select(array_to_vector(F.array((F.col("id") % 7).cast("double"))).alias("features"),
                                      F.col("id").cast("double").alias("label"))
    blocks, _ = binned_blocks(rows, ["label"], 60_000, 1)
    assert blocks.getNumPartitions() == 1
    assert blocks.map(lambda block: len(block[1])).sum() == 60_000
