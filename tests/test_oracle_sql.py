"""Every query with reference SQL returns the same rows as DuckDB over the same tables.

Runs on the smallest folder and on the folder of odd rows (nulls, repeats, repeated keys).
"""

import pytest

from conftest import data_root
from episcope.plans import cleaning, metrics, modelling, reports, streaming_jobs
from oracle import assert_same

# Query name -> (job, reference SQL, ordered comparison)
CASES = {
    "ingest_reports": (cleaning.typed_reports, cleaning.INGEST_REPORTS_SQL, False),
    "census_density": (cleaning.census_density, cleaning.CENSUS_DENSITY_QUERY_SQL, False),
    "clean_reports": (cleaning.processed_frame, cleaning.CLEAN_REPORTS_SQL, False),
    "clean_reports_curated": (cleaning.curated_frame, cleaning.CLEAN_REPORTS_CURATED_SQL, False),
    "cleaning_audit": (reports.cleaning_audit, reports.CLEANING_AUDIT_SQL, False),
    "duplicate_reports": (reports.duplicate_reports, reports.DUPLICATE_REPORTS_SQL, False),
    "unparseable_values": (reports.unparseable_values, reports.UNPARSEABLE_VALUES_SQL, False),
    "preview_reports": (reports.preview_reports, reports.PREVIEW_REPORTS_SQL, True),
    "label_surges": (reports.label_surges, reports.LABEL_SURGES_SQL, False),
    "label_surges_curated": (reports.label_surges_curated, reports.LABEL_SURGES_CURATED_SQL, False),
    "surge_class_balance": (reports.surge_class_balance, reports.SURGE_CLASS_BALANCE_SQL, True),
    "class_weights": (modelling.class_weights, modelling.CLASS_WEIGHTS_SQL, True),
    "linear_trends": (reports.linear_trends, reports.LINEAR_TRENDS_SQL, False),
    "trend_lines": (reports.trend_lines, reports.TREND_LINES_SQL, False),
    "apply_threshold": (metrics.apply_threshold, metrics.APPLY_THRESHOLD_SQL, False),
    "tune_threshold": (metrics.tune_threshold, metrics.TUNE_THRESHOLD_SQL, True),
    "prediction_accuracy": (metrics.prediction_accuracy, metrics.PREDICTION_ACCURACY_SQL, False),
    "confusion_matrix": (metrics.confusion_matrix, metrics.CONFUSION_MATRIX_SQL, True),
    "classification_report": (metrics.classification_report, metrics.CLASSIFICATION_REPORT_SQL, False),
    "roc_auc": (metrics.roc_auc, metrics.ROC_AUC_SQL, False),
    "roc_curve": (metrics.roc_curve, metrics.ROC_CURVE_SQL, True),
    "pr_curve": (metrics.pr_curve, metrics.PR_CURVE_SQL, True),
    "unmatched_districts": (reports.unmatched_districts, reports.UNMATCHED_DISTRICTS_SQL, True),
    "table_shape": (reports.table_shape, reports.TABLE_SHAPE_SQL, False),
    "null_counts_raw": (reports.null_counts_raw, reports.NULL_COUNTS_RAW_SQL, False),
    "null_counts_cleaned": (reports.null_counts_cleaned, reports.NULL_COUNTS_CLEANED_SQL, False),
    "describe_measures": (reports.describe_measures, reports.DESCRIBE_MEASURES_SQL, False),
    "dataset_overview": (reports.dataset_overview, reports.DATASET_OVERVIEW_SQL, False),
    "disease_value_counts": (reports.disease_value_counts, reports.DISEASE_VALUE_COUNTS_SQL, True),
    "climate_ranges": (reports.climate_ranges, reports.CLIMATE_RANGES_SQL, False),
    "distinct_diseases": (reports.distinct_diseases, reports.DISTINCT_DISEASES_SQL, True),
    "distinct_districts": (reports.distinct_districts, reports.DISTINCT_DISTRICTS_SQL, True),
    "state_profile": (reports.state_profile, reports.STATE_PROFILE_SQL, False),
    "district_risk_ranking": (reports.district_risk_ranking, reports.DISTRICT_RISK_RANKING_SQL, True),
    "top_risk_districts": (reports.top_risk_districts, reports.TOP_RISK_DISTRICTS_SQL, True),
    "curated_risk_ranking": (reports.curated_risk_ranking, reports.CURATED_RISK_RANKING_SQL, True),
    "district_risk_factors": (reports.district_risk_factors, reports.DISTRICT_RISK_FACTORS_SQL, False),
    "detect_surges": (reports.detect_surges, reports.DETECT_SURGES_SQL, True),
    "top_states": (reports.top_states, reports.TOP_STATES_SQL, True),
    "top_districts": (reports.top_districts, reports.TOP_DISTRICTS_SQL, True),
    "top_diseases": (reports.top_diseases, reports.TOP_DISEASES_SQL, True),
    "district_summary": (reports.district_summary, reports.DISTRICT_SUMMARY_SQL, True),
    "disease_breakdown": (reports.disease_breakdown, reports.DISEASE_BREAKDOWN_SQL, False),
    "seasonal_summary": (reports.seasonal_summary, reports.SEASONAL_SUMMARY_SQL, True),
    "season_disease_totals": (reports.season_disease_totals, reports.SEASON_DISEASE_TOTALS_SQL, True),
    "monthly_trend": (reports.monthly_trend, reports.MONTHLY_TREND_SQL, True),
    "series_monthly_totals": (reports.series_monthly_totals, reports.SERIES_MONTHLY_TOTALS_SQL, False),
    "yearly_totals": (reports.yearly_totals, reports.YEARLY_TOTALS_SQL, True),
    "temperature_histogram": (reports.temperature_histogram, reports.TEMPERATURE_HISTOGRAM_SQL, True),
    "series_baselines": (reports.series_baselines, reports.SERIES_BASELINES_SQL, False),
    "next_month_cases": (reports.next_month_cases, reports.NEXT_MONTH_CASES_SQL, False),
    "correlation_matrix": (reports.correlation_matrix, reports.CORRELATION_MATRIX_SQL, False),
    "stream_series_monthly_totals": (
        streaming_jobs.stream_series_monthly_totals,
        streaming_jobs.STREAM_SERIES_MONTHLY_TOTALS_SQL,
        False,
    ),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    data_dir = f"{data_root()}/{folder}"
    job, sql, ordered = CASES[name]
    assert_same(job(spark, data_dir), sql, data_dir, ordered=ordered)


def test_climate_correlation_coefficients(spark):
    data_dir = f"{data_root()}/odd"
    got = reports.climate_correlation(spark, data_dir).select("variable", "n", "correlation")
    assert_same(got, reports.CLIMATE_CORRELATION_COEFFICIENTS_SQL, data_dir)
