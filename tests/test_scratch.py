from pathlib import Path

import pytest

from starsift.operators.graph import connected_components
from starsift.plans import ratings
from starsift.sources.scratch import (
    materialize,
    drop_scratch_tables,
    get_checkpoint_dir,
)
from tests.support import create_df


def list_scratch_tables(spark):
    return set(Path(get_checkpoint_dir(spark)).glob("starsift-scratch-*/*"))


def test_only_scratch_tables_are_dropped(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    source_df = spark.read.parquet(str(tmp_path / "own"))
    tables_before = list_scratch_tables(spark)
    scratch_df = materialize(source_df)
    drop_scratch_tables(source_df, scratch_df.filter("id > 0"))
    assert (source_df.count(), scratch_df.count()) == (3, 3)
    drop_scratch_tables(scratch_df, scratch_df)
    assert list_scratch_tables(spark) == tables_before


def chain_components(spark, _):
    return connected_components(
        create_df(spark, "a int, b int", [(n, n + 1) for n in range(40)])
    )


@pytest.mark.parametrize("job", [ratings.rating_baselines, chain_components])
def test_iterative_jobs_drop_intermediate_scratch_tables(spark, odd_dir, job):
    tables_before = list_scratch_tables(spark)
    assert job(spark, odd_dir).collect()
    assert len(list_scratch_tables(spark) - tables_before) <= 3
