from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from barcast.operators import keyed
from barcast.session import session_settings


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-table code paths on small inputs: multiple partitions and no broadcast joins."""
    monkeypatch.setattr(keyed, "BROADCAST_KEY_LIMIT", -1)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings | {"spark.sql.shuffle.partitions": "5"}):
        yield


@pytest.fixture(params=["sf0.001", "odd"])
def sample_folder(request: pytest.FixtureRequest, data_root: str) -> str:
    """Provide the path to the smallest sample dataset and, if available, its variant with extra nulls and duplicates."""
    data_dir = Path(data_root, request.param)
    if not data_dir.is_dir():
        pytest.skip(f"there is no folder named {request.param} among the sample tables")
    return str(data_dir)
