from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from fundspark.errors import JobAbortedError
from fundspark.session import (
    CHECKPOINT_SETTING,
    pin,
    checkpoint_result,
    pin_scope,
    scratch_path,
    run_concurrently,
)


def get_checkpoint_path(df):
    return Path(urlsplit(df.inputFiles()[0]).path).parent


def test_scope_deletes_only_its_own_checkpoints(spark):
    def create_checkpoint():
        return get_checkpoint_path(pin(spark.range(3)))

    outer_path = create_checkpoint()
    with pin_scope(spark):
        temp_paths = run_concurrently(create_checkpoint, create_checkpoint)
        with pin_scope(spark, keep=True):
            retained_path = create_checkpoint()
    assert outer_path.is_relative_to(spark.conf.get(CHECKPOINT_SETTING))
    assert [path.exists() for path in (outer_path, retained_path, *temp_paths)] == [
        True,
        True,
        False,
        False,
    ]


def test_result_checkpoint_outlives_intermediates_but_not_caller_scope(spark):
    intermediate_paths = []

    def compute():
        intermediate_paths.append(get_checkpoint_path(df := pin(spark.range(3))))
        return df.where("id > 0")

    with pin_scope(spark):
        result_df = checkpoint_result(spark, compute)
        assert result_df.count() == 2 and not intermediate_paths[0].exists()
    assert not get_checkpoint_path(result_df).exists()


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(JobAbortedError, match=CHECKPOINT_SETTING):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "anything")
