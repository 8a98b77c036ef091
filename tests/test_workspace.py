"""Tests for output folder resolution and concurrent Spark actions."""

from types import SimpleNamespace

import pytest

from loadwright.errors import ConfigurationError
from loadwright.session import run_concurrently
from loadwright.workspace import resolve_output_folder, get_shared_folder


def test_output_defaults_to_shared_folder_unless_specified(spark):
    first, second = (resolve_output_folder(spark, None, "job") for _ in range(2))
    assert first != second and first.startswith(
        spark.conf.get("spark.checkpoint.dir") + "/job-"
    )
    assert (
        resolve_output_folder(spark, "s3a://bucket/run/", "job") == "s3a://bucket/run"
    )


def test_cluster_without_shared_folder_raises_configuration_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("caller", "test")
    try:
        actions = [spark.range(3).count, lambda: context.getLocalProperty("caller")]
        assert run_concurrently(spark, actions) == [3, "test"]
    finally:
        context.setLocalProperty("caller", None)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
