"""Fitted MLlib models, once exported to tables, score exactly as MLlib does."""

import math
import os

import numpy as np
import pytest
from candor.operators.segments import node_counts
from candor.plans import tables, training


def test_surrogate_leaves_hold_the_mean_of_their_rows(spark, small_dir):
    report = training.surrogate_tree_report(spark, small_dir).collect()
    assert len(report) <= 15
    by_id = {r.node_id: r for r in report}
    root = [r for r in report if r.parent_id is None][0]
    assert root.rows == tables.test_table(spark, small_dir).count()
    for r in report:
        if r.value is not None and r.rows:
            assert r.value == pytest.approx(r.mean_p1, abs=1e-9)
        kids = [k for k in report if k.parent_id == r.node_id]
        if kids:
            assert sum(k.rows for k in kids) == r.rows
    assert by_id
