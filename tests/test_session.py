"""Test materialization of intermediate results and concurrent Spark actions."""

import time
from types import SimpleNamespace

import pytest

from grantlake.session import materialize, get_shared_folder, run_concurrently, stash
from grantlake.storage import Folder


def test_intermediate_results_are_written_to_shared_folder(spark):
    folder = Folder(spark, get_shared_folder(spark))
    initial_names = set(folder.names())
    materialized_dfs = [materialize(spark.range(3)), stash(spark.range(3))]
    assert len(set(folder.names()) - initial_names) == len(materialized_dfs)
    assert spark.conf.get("spark.checkpoint.dir", "") in folder.path


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_action_cancels_concurrent_actions(spark):
    def fail():
        time.sleep(2)
        raise OSError("made-up failure")

    slow_df = spark.range(1).selectExpr(
        "java_method('java.lang.Thread', 'sleep', 60000L)"
    )
    start_time = time.monotonic()
    results = run_concurrently(spark, [lambda: 1, fail, slow_df.collect])

    assert next(results) == 1
    with pytest.raises(OSError, match="made-up failure"):
        next(results)
    assert time.monotonic() - start_time < 45
