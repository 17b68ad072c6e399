"""Every job with reference SQL returns what the SQL states, on the smallest tables."""

import pytest

from candor.plans import evaluate, explain, reference_sql, requests, tables
from compare import compare, duck

JOBS = {
    "seeded_split": tables.seeded_split,
    "split_counts": tables.split_counts,
    "categorical_encode": tables.categorical_encode,
    "column_edit": tables.column_edit,
    "record_lookup": tables.record_lookup,
    "append_rows": tables.append_rows,
    "row_sum": tables.row_sum,
    "csv_scan": tables.csv_scan,
    "load_credit_tables": tables.load_credit_tables,
    "level_grid": explain.level_grid,
    "quantile_grid": explain.quantile_grid,
    "glm_predict": explain.glm_predict,
    "sigmoid": explain.sigmoid_scores,
    "glm_ice_curves": explain.glm_ice_curves,
    "glm_partial_dependence": explain.glm_partial_dependence,
    "glm_coefficient_report": explain.glm_coefficient_report,
    "gbm_predict": explain.gbm_predict,
    "attach_predictions": explain.attach_predictions,
    "ice_curves": explain.ice_curves,
    "partial_dependence": explain.partial_dependence,
    "threshold_metrics": evaluate.threshold_metrics,
    "binary_metrics": evaluate.binary_metrics,
    "score_applications_batch": requests.score_applications_batch,
    "variable_importance": explain.variable_importance_report,
}


@pytest.mark.parametrize("name", sorted(reference_sql.ORACLES))
def test_job_equals_reference_sql(spark, small_dir, name):
    ours, theirs = compare(JOBS[name](spark, small_dir), duck(small_dir), reference_sql.ORACLES[name])
    assert len(ours) == len(theirs)
    assert ours == theirs
