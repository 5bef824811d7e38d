"""Connected components of link tables, and the jobs that they take."""

from __future__ import annotations

import numpy as np

from twinledger.llm.components import components, forest


def _links(spark, a, b):
    return spark.createDataFrame(list(zip(a.tolist(), b.tolist())), "a long, b long")


def test_a_small_table_takes_few_jobs(spark):
    chain = np.random.default_rng(3).permutation(500)
    context = spark.sparkContext
    context.setJobGroup("chain", "components of a chain")
    try:
        found = components(_links(spark, chain[:-1], chain[1:])).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        context.setLocalProperty("spark.job.description", None)
    assert sorted(map(tuple, found)) == [(k, 0) for k in range(500)]
    assert len(context.statusTracker().getJobIdsForGroup("chain")) < 15


def test_links_of_many_tasks_are_joined_up(spark):
    drawn = np.random.default_rng(4)
    a, b = drawn.integers(0, 3000, (2, 2000))
    # a chain and a star besides, whose links are spread over all tasks
    chain = 3000 + drawn.permutation(300)
    a, b = np.concatenate((a, chain[:-1], np.full(400, 3700))), np.concatenate((b, chain[1:], 3600 + np.arange(400)))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        rows = _links(spark, a, b).union(spark.createDataFrame([(None, 1), (2, None)], "a long, b long"))
        found = components(rows).collect()
    finally:
        spark.conf.set(setting, before)
    linked = np.unique(np.concatenate((a[a != b], b[a != b])))
    assert sorted(map(tuple, found)) == list(zip(linked.tolist(), forest(4000, a, b)[linked].tolist()))
