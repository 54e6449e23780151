"""Tests for the partitioning of the window model's training data."""

import pytest

from tests.builders import at
from wardcast.forecasting import features, window_model
from wardcast.plans import marts


def test_training_preserves_input_partition_count(
    spark, make_feeds, warehouse, monkeypatch
):
    def fake_fit(estimator, training_df):
        raise InterruptedError(training_df.rdd.getNumPartitions())

    monkeypatch.setattr(window_model.GBTRegressor, "fit", fake_fit)
    dispatches = [
        {"zone": f"Z{n % 8}", "dispatch_ts": at(n // 8)} for n in range(8 * 200)
    ]
    zone_hours_df = marts.ambulance_zone_hour(
        make_feeds(dispatches=dispatches).read("dispatches")
    )
    with warehouse.change() as txn:
        windows_df = features.store_sequence_windows(txn, zone_hours_df)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with pytest.raises(InterruptedError) as exc_info, warehouse.change() as txn:
            window_model.train(txn)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert exc_info.value.args == (windows_df.rdd.getNumPartitions(),)
