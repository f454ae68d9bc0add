"""Jobs leave their results where they are told to, complete and only once."""

import uuid
from skyledger.plans import activity
from skyledger.sources.tables import Tables


def test_second_run_replaces_the_first(spark, sf0001, tmp_path):
    place = {"out_dir": str(tmp_path), "database": f"loyalty_{uuid.uuid4().hex[:8]}"}
    for _ in range(2):
        cohorts = activity.cohort_retention(spark, sf0001, **place)
        members = activity.churn_from_activity(spark, sf0001, **place)
    assert spark.table(f"{place['database']}.retention_analysis").count() == cohorts.count() > 0
    stored = spark.table(f"{place['database']}.churn_analysis")
    assert stored.count() == stored.select("id").distinct().count() == members.count() > 0


def test_run_summary_is_exported_as_one_object(spark, sf0001, tmp_path):
    figures = activity.dataset_summary(spark, sf0001, str(tmp_path)).first()
    (written,) = spark.read.json(f"{tmp_path}/analysis_summary").collect()
    assert written.total_customers == figures.total_customers > 0
    assert written.datasets_processed.flight_activity == figures.flight_activity_records
