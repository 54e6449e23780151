from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, when

from wardcast.llm.frames import skew_safe_join, sum_over_partitions
from wardcast.llm.storage import materialise_table, working_tables


@pytest.mark.parametrize("by_id", [False, True])
def test_distributes_skewed_join_key_across_partitions(spark, by_id):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(0, 90_000, numPartitions=8)
    join_key = expr("IF(id % 3 = 0, 0, id)")
    lookup_df = session.range(60_000).selectExpr("id AS key", "id AS found")
    joined_df = skew_safe_join(
        df, join_key, lookup_df, spread=col("id") if by_id else None
    )
    is_correct = col("found").eqNullSafe(when(join_key < 60_000, join_key))
    rows_per_partition = Counter(
        joined_df.filter(is_correct).select(spark_partition_id()).collect()
    )
    assert rows_per_partition.total() == 90_000
    assert max(rows_per_partition.values()) < 21_000


def test_sums_multi_chunk_arrays_across_partitions(spark):
    def compute_histogram(batches):
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        return np.bincount(ids % 20_000, minlength=20_000).reshape(100, 200)

    total = sum_over_partitions(
        spark.range(0, 60_000, numPartitions=7), compute_histogram, (100, 200)
    )
    assert np.array_equal(total, np.full((100, 200), 3))


def test_deletes_working_tables_and_keeps_materialised_results(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with working_tables(spark, "passing") as materialise:
        result = materialise_table(materialise(spark.range(3)), "lasting")
        assert list(checkpoint_dir.glob("passing-*"))
    assert not list(checkpoint_dir.glob("passing-*"))
    assert result.count() == 3
