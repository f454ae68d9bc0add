"""Physical plans: filters and column pruning reach the Parquet scan, the
churn and retention models do not shuffle, and no job evaluates Python per
row."""

import pytest

from skyledger.plans import activity, churn, retention, segments


def _plan(df):
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_churn_pushes_filter_and_prunes_columns(spark, sf001):
    plan = _plan(churn.churn_frequency(spark, sf001))
    pushed = plan.split("PushedFilters: ")[1].splitlines()[0]
    for f in ("IsNotNull(loyalty_number)", "IsNotNull(total_flights_lifetime)", "GreaterThan(total_flights_lifetime,0)"):
        assert f in pushed
    read_schema = plan.split("ReadSchema: ")[1].splitlines()[0]
    assert "avg_salary" not in read_schema and "education" not in read_schema
    assert "Exchange" not in plan


def test_retention_has_no_shuffle(spark, sf001):
    plan = _plan(retention.monthly_retention(spark, sf001))
    assert "Exchange" not in plan
    assert "GreaterThan(unique_customers,0)" in plan


@pytest.mark.parametrize(
    "fn",
    [churn.churn_rfm, segments.loyalty_segments_prerounded, activity.join_customer_activity, activity.cohort_retention,
     activity.inactivity_gaps, activity.education_analysis],
)
def test_no_python_evaluation(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_segments_aggregate_partially_before_shuffle(spark, sf001):
    plan = _plan(segments.loyalty_segments(spark, sf001))
    assert "partial_avg" in plan or "partial_sum" in plan
    assert "IsNotNull(loyalty_card)" in plan


@pytest.mark.parametrize("fn", [churn.churn_rfm, churn.churn_four_tier])
def test_churn_models_do_not_shuffle(spark, sf001, fn):
    assert "Exchange" not in _plan(fn(spark, sf001))


def test_raw_activity_reduced_before_member_join(spark, sf001):
    plan = _plan(activity.join_customer_activity(spark, sf001))
    keys = [a.split(")")[0] for a in plan.split("Arguments: hashpartitioning(")[1:]]
    # exact-row de-duplication hashes on all eleven columns, then member-months
    assert any("loaded_at" in k and "distance" in k for k in keys)
    assert any(k.startswith("loyalty_number") and "year" in k and "loaded_at" not in k for k in keys)
    assert "partial_sum" in plan
