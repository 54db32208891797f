"""Tests that vector reduction parallelism scales with the shard count."""

import re

from tests.helpers import get_executed_plan
from twintext.operators.shards import reduce_vectors
from twintext.runtime import create_local_dataframe


def test_shuffle_partition_count_scales_with_shard_count(spark):
    partials_df = create_local_dataframe(
        spark, [(0, 1, [1.0])], "shard int, row_id bigint, vector array<float>"
    )
    plan = get_executed_plan(reduce_vectors(partials_df, ["row_id"], 500))
    assert re.findall(r"hashpartitioning\(row_id\S+, (\d+)\)", plan) == ["500"]
