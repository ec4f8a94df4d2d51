"""Test that corpus-wide aggregation is independent of how rows are partitioned."""

from unittest import mock

import numpy as np
import pytest

from volkeeper.llm import runtime


@pytest.mark.parametrize(("n_rows", "fan_in"), [(0, 2), (1000, 2), (1000, 1024)])
def test_aggregate_vector_sums_across_partitions(spark, n_rows, fan_in):
    def update_counts(counts, batch):
        np.add.at(counts, batch["id"].to_numpy() ** 2 % 100, 1)

    runtime.configure_session(spark)
    with mock.patch.object(runtime, "_SUM_FAN_IN", fan_in):
        total = runtime.aggregate_vector(
            spark.range(n_rows, numPartitions=5), update_counts, 100, np.int64
        )
    assert (
        total.tolist()
        == np.bincount(np.arange(n_rows) ** 2 % 100, minlength=100).tolist()
    )
