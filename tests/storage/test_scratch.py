from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from firstlight.storage.scratch import cut_lineage, get_scratch_root, staging


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpointed_df = cut_lineage(spark.range(5))
    assert checkpointed_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in checkpointed_df.inputFiles()
    )


def test_staging_cleans_up_only_its_own_tables(spark):
    checkpointed_df = cut_lineage(spark.range(5))
    with pytest.raises(ZeroDivisionError), staging(spark) as stage:
        staged_files = [
            Path(urlparse(file).path) for file in stage(spark.range(5)).inputFiles()
        ]
        assert all(file.exists() for file in staged_files)
        raise ZeroDivisionError
    assert not any(file.exists() for file in staged_files)
    assert checkpointed_df.count() == 5


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
