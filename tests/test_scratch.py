from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from tillhouse.scratch import materialize, shared_folder, short_lived, temporary
from tillhouse.session import run_concurrently


def list_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def make_cluster_session(checkpoint_dir):
    spark = mock.Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    assert shared_folder(make_cluster_session("hdfs:///shared")) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session(None))


def test_temporary_cleans_up_only_its_own_files(spark):
    retained_df = materialize(spark.range(3), "rows")
    with pytest.raises(KeyError), temporary(spark.range(5), "rows") as temp_df:
        files = list_input_files(temp_df)
        assert temp_df.count() == 5
        raise KeyError
    assert not any(path.parent.exists() for path in files)
    assert retained_df.count() == 3
    assert all(
        path.is_relative_to(urlparse(shared_folder(spark)).path)
        for path in list_input_files(retained_df)
    )


def test_short_lived_cleans_up_data_materialized_across_threads(spark):
    outer_df = materialize(spark.range(1), "rows")
    with short_lived():
        scoped_dfs = [
            materialize(spark.range(2), "rows"),
            *run_concurrently(spark, [lambda: materialize(outer_df, "rows")]),
        ]
        files = [path for df in scoped_dfs for path in list_input_files(df)]
    assert files and not any(path.exists() for path in files)
    assert outer_df.count() == materialize(outer_df, "rows").count() == 1


def test_concurrent_jobs_all_finish_before_a_failure_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(4).count())]
        )
    assert finished == [4]
