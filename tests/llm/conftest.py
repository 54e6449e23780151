import pytest

from wardcast.llm import frames


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Force the large-table join path: disable broadcast joins and salt every repeated key."""
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
