"""Tests that scratch tables are deleted when the scope that created them exits."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from squadlake.workspace import pin_as_table, scratch_scope


def get_first_input_file(df: DataFrame) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    df = spark.range(3, numPartitions=1)
    preexisting_file = get_first_input_file(pin_as_table(df))
    with scratch_scope(spark):
        with scratch_scope(spark):
            inner_file = get_first_input_file(pin_as_table(df))
            assert inner_file.exists()
        outer_file = get_first_input_file(pin_as_table(df))
        assert outer_file.exists() and not inner_file.exists()
    assert preexisting_file.exists() and not outer_file.exists()
    assert (
        get_first_input_file(pin_as_table(df)).parents[1] == preexisting_file.parents[1]
    )


def test_scratch_scope_cleans_up_on_exception(spark):
    with pytest.raises(RuntimeError), scratch_scope(spark):
        scratch_file = get_first_input_file(
            pin_as_table(spark.range(3, numPartitions=1))
        )
        raise RuntimeError("Made-up failure")
    assert not scratch_file.exists()
