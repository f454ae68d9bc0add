"""The upstream analysis job: clean the raw activity and member profiles,
join them with the calendar, and publish the summary extracts, analyses and
joined datasets that the daily batch and the reports consume.

The joined dataset is written once as Parquet and every other output is
derived from that written copy: the expensive preparation runs once, and the
lineage of the later outputs starts at durable files, so a lost executor
costs a re-read, not a re-run of the preparation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import enrich, prepare, summaries, trends
from skyledger.session import cut_lineage, output_folder, run_concurrently
from skyledger.sources import sinks
from skyledger.sources.result_store import job_store, with_surrogate_key
from skyledger.sources.tables import Tables
from skyledger.plans.activity import (
    BUILD_CARD_PERFORMANCE_SQL,
    BUILD_CUSTOMER_SUMMARY_SQL,
    BUILD_MONTHLY_TRENDS_SQL,
    CHURN_FROM_ACTIVITY_SQL,
    COHORT_RETENTION_SQL,
    EDUCATION_ANALYSIS_SQL,
    JOIN_CUSTOMER_ACTIVITY_SQL,
    LOYALTY_CARD_ANALYSIS_SQL,
)


def run_upstream_analysis(spark: SparkSession, tables_dir: str, out_dir: str, run_date: dt.date | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = out_dir.rstrip("/")
    written: list[tuple[str, int]] = []

    joined_path = f"{out}/parquet/customer_flight_complete"
    joined_rows = sinks.write_parquet(
        prepare.join_customer_activity(t.flight_activity, t.loyalty_history, t.calendar), joined_path
    )
    written.append(("customer_flight_complete", joined_rows))
    joined = spark.read.parquet(joined_path)

    summary_path = f"{out}/csv/customer_summary"
    monthly_path = f"{out}/csv/monthly_trends"
    built_summary = summaries.build_customer_summary(joined)
    monthly = summaries.build_monthly_trends(joined)
    # independent outputs of the joined copy are written side by side
    first = run_concurrently(
        {
            "customer_summary": lambda: sinks.write_csv_folder(built_summary, summary_path),
            "monthly_trends": lambda: sinks.write_csv_folder(monthly, monthly_path),
            "loyalty_card_performance": lambda: sinks.write_csv_folder(
                summaries.build_card_performance(joined), f"{out}/csv/loyalty_card_performance"
            ),
            "customer_flight_enhanced": lambda: sinks.write_parquet(
                enrich.enrich_activity(joined), f"{out}/parquet/customer_flight_enhanced", partition_by=["year"]
            ),
        }
    )
    # the analyses start from the rows themselves, not from their text in the CSV files
    summary = cut_lineage(built_summary, "customer_summary")
    monthly_back = summaries.build_monthly_trends(joined)

    def csv_and_json(name: str, frame: DataFrame):
        def write() -> int:
            rows = sinks.write_csv_folder(frame, f"{out}/csv/{name}")
            sinks.write_json_records(frame, f"{out}/json/{name}")
            return rows

        return write

    second = run_concurrently(
        {
            "loyalty_card_analysis": csv_and_json("loyalty_card_analysis", summaries.loyalty_card_analysis(summary)),
            "education_analysis": csv_and_json("education_analysis", summaries.education_analysis(summary)),
            "time_trends_analysis": csv_and_json("time_trends_analysis", trends.time_trends(monthly_back)),
        }
    )
    for name in ("customer_summary", "monthly_trends", "loyalty_card_performance"):
        written.append((name, first[name]))
    for name in ("loyalty_card_analysis", "education_analysis", "time_trends_analysis"):
        written.append((name, second[name]))
    written.append(("customer_flight_enhanced", first["customer_flight_enhanced"]))

    figures = summaries.dataset_summary(summary, joined, t.calendar, t.flight_activity, t.loyalty_history)
    written.append(
        ("analysis_summary", sinks.write_json_records(summaries.summary_document(figures, run_date), f"{out}/json/analysis_summary"))
    )
    return spark.createDataFrame(written, "output_name string, rows bigint")


def upstream_loyalty_analysis(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the upstream analysis into ``out_dir`` or a fresh folder under the shared root."""
    return run_upstream_analysis(spark, tables_dir, output_folder(spark, "upstream_loyalty_analysis", out_dir))


def fill_analysis_tables(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = dt.date(2025, 1, 1),
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Fill the activity-based churn table (with a surrogate id) and the
    cohort retention table; returns one row per table with its row count.

    The surrogate id is ``monotonically_increasing_id``: unique without a
    global sort, so it scales with the member count (ids have gaps).
    """
    from skyledger.operators import activity as act
    from skyledger.operators.churn import churn_from_activity

    t = Tables(spark, tables_dir)
    store, _ = job_store(spark, "fill_analysis_tables", out_dir, database)
    clean = cut_lineage(prepare.merge_duplicate_activity(t.flight_activity), "member_months")
    joined = prepare.join_profiles(clean, t.loyalty_history, t.calendar, salary=False)
    rows = store.replace(
        {
            "churn_analysis": with_surrogate_key(churn_from_activity(joined, as_of)),
            "retention_analysis": act.cohort_retention(clean),
        }
    )
    return spark.createDataFrame(list(rows.items()), "table_name string, rows bigint")


# ------------------------------------------------------------------------ SQL

UPSTREAM_LOYALTY_ANALYSIS_SQL = f"""
SELECT 'customer_flight_complete' AS output_name, count(*) AS rows FROM ({JOIN_CUSTOMER_ACTIVITY_SQL})
UNION ALL SELECT 'customer_summary', count(*) FROM ({BUILD_CUSTOMER_SUMMARY_SQL})
UNION ALL SELECT 'monthly_trends', count(*) FROM ({BUILD_MONTHLY_TRENDS_SQL})
UNION ALL SELECT 'loyalty_card_performance', count(*) FROM ({BUILD_CARD_PERFORMANCE_SQL})
UNION ALL SELECT 'loyalty_card_analysis', count(*) FROM ({LOYALTY_CARD_ANALYSIS_SQL})
UNION ALL SELECT 'education_analysis', count(*) FROM ({EDUCATION_ANALYSIS_SQL})
UNION ALL SELECT 'time_trends_analysis', count(*) FROM ({BUILD_MONTHLY_TRENDS_SQL})
UNION ALL SELECT 'customer_flight_enhanced', count(*) FROM ({JOIN_CUSTOMER_ACTIVITY_SQL})
UNION ALL SELECT 'analysis_summary', 1
"""

FILL_ANALYSIS_TABLES_SQL = f"""
SELECT 'churn_analysis' AS table_name, count(*) AS rows FROM ({CHURN_FROM_ACTIVITY_SQL})
UNION ALL SELECT 'retention_analysis', count(*) FROM ({COHORT_RETENTION_SQL})
"""
