"""Test that intermediate results use the shared scratch directory, with no local fallback on a cluster."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from commitlake.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
    temporary_scratch,
)


def mock_session_without_scratch_dir(master: str) -> Mock:
    mock_attrs = {
        "conf.get.return_value": None,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    return Mock(**mock_attrs, **{"sparkContext.master": master})


@pytest.mark.parametrize("size", [0, 10])
def test_rows_are_materialized_in_checkpoint_dir_and_counted(spark, size):
    materialized_df, even_count = materialize_with_count(
        spark.range(size).distinct(), "count_if(id % 2 = 0)"
    )
    assert (materialized_df.count(), even_count) == (size, size // 2)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_temporary_scratch_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with pytest.raises(InterruptedError), temporary_scratch(spark):
        with temporary_scratch(spark):
            inner_df = materialize(spark.range(5))
        assert inner_df.count() == 5
        raise InterruptedError
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert existing_df.count() == materialize(existing_df).count() == 3


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert Path(
        new_scratch_path(mock_session_without_scratch_dir("local[8]"), "step")
    ).parent.is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_session_without_scratch_dir("yarn"), "step")
