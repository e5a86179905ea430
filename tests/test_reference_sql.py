"""Every job that has reference SQL equals it, on the small tables and on the odd ones."""

from __future__ import annotations

import os

import pytest

from frames import compare, duck
from overround.plans import jobs
from overround.plans.reference_sql import ORACLE_SQL
from overround.streaming import streams


def _job(name):
    return getattr(jobs, name, None) or getattr(streams, name)


DATASETS = ["sf0.001", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_equals_reference_sql(spark, data_root, dataset, name):
    data_dir = f"{data_root}/{dataset}"
    if not os.path.exists(f"{data_dir}/match_feed.parquet"):
        pytest.skip(f"{dataset} tables absent")
    result = _job(name)(spark, data_dir)
    reference = duck(data_dir).sql(ORACLE_SQL[name]).df()
    problems = compare(result.toPandas(), reference, list(result.columns))
    assert not problems, "\n".join(problems)
