from types import SimpleNamespace

import pytest

from stockpot.sources.scratch import CHECKPOINT_DIR_KEY, get_shared_folder, store


def test_store_writes_to_configured_checkpoint_dir(spark):
    stored_df = store(spark.range(5), "numbers")
    assert stored_df.count() == 5
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in file for file in stored_df.inputFiles()
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(cluster_session)
