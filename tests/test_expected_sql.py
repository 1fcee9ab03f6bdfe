"""Every job that has expected-result SQL gives the same rows as DuckDB, on clean and on odd data."""

from __future__ import annotations

import pytest

from daypanel.plans import cleaning, evaluation, mood, panel, profile, training_logs
from tests.helpers import assert_same, duckdb_frame

CASES = [
    (mood.trailing_mood_forecast, mood.TRAILING_MOOD_FORECAST_SQL),
    (mood.mood_classes, mood.MOOD_CLASSES_SQL),
    (mood.round_mood_half_steps, mood.ROUND_MOOD_HALF_STEPS_SQL),
    (mood.standardize_mood, mood.STANDARDIZE_MOOD_SQL),
    (mood.mood_runs, mood.MOOD_RUNS_SQL),
    (mood.long_mood_runs, mood.LONG_MOOD_RUNS_SQL),
    (mood.class_counts_in_runs, mood.CLASS_COUNTS_IN_RUNS_SQL),
    (mood.next_day_mood, mood.NEXT_DAY_MOOD_SQL),
    (mood.next_day_mood_labels, mood.NEXT_DAY_MOOD_LABELS_SQL),
    (mood.trailing_forecast_metrics, mood.TRAILING_FORECAST_METRICS_SQL),
    (cleaning.derive_time_parts, cleaning.DERIVE_TIME_PARTS_SQL),
    (cleaning.select_app_readings, cleaning.SELECT_APP_READINGS_SQL),
    (cleaning.drop_invalid_readings, cleaning.DROP_INVALID_READINGS_SQL),
    (cleaning.cap_reading_durations, cleaning.CAP_READING_DURATIONS_SQL),
    (cleaning.usage_intervals, cleaning.USAGE_INTERVALS_SQL),
    (cleaning.undeclared_variables, cleaning.UNDECLARED_VARIABLES_SQL),
    (cleaning.cleaning_loss_report, cleaning.CLEANING_LOSS_REPORT_SQL),
    (cleaning.clean_event_log, cleaning.CLEAN_EVENT_LOG_SQL),
    (cleaning.daily_phone_time, cleaning.DAILY_PHONE_TIME_SQL),
    (panel.capped_panel, panel.BUILD_DAILY_PANEL_SQL),
    (panel.build_daily_panel, panel.BUILD_DAILY_PANEL_SQL),
    (panel.complete_panel_days, panel.COMPLETE_PANEL_DAYS_SQL),
    (panel.combine_usage_features, panel.COMBINE_USAGE_FEATURES_SQL),
    (panel.minmax_scale, panel.MINMAX_SCALE_SQL),
    (panel.unpivot_daily_panel, panel.UNPIVOT_DAILY_PANEL_SQL),
    (panel.daily_total_cap_audit, panel.DAILY_TOTAL_CAP_AUDIT_SQL),
    (panel.daily_pivot_discovered, panel.DAILY_PIVOT_DISCOVERED_SQL),
    (panel.reload_feature_table, panel.BUILD_DAILY_PANEL_SQL),
    (panel.panel_histograms, panel.PANEL_HISTOGRAMS_SQL),
    (panel.panel_boxplots, panel.PANEL_BOXPLOTS_SQL),
    (panel.lagged_target_features, panel.LAGGED_TARGET_FEATURES_SQL),
    (panel.lagged_mood_correlations, panel.LAGGED_MOOD_CORRELATIONS_SQL),
    (profile.daily_variable_counts, profile.DAILY_VARIABLE_COUNTS_SQL),
    (profile.missing_mood_periods, profile.MISSING_MOOD_PERIODS_SQL),
    (profile.error_source_report, profile.ERROR_SOURCE_REPORT_SQL),
    (training_logs.train_loss_curve, training_logs.TRAIN_LOSS_CURVE_SQL),
    (training_logs.compare_logged_settings, training_logs.COMPARE_LOGGED_SETTINGS_SQL),
    (profile.dataset_summary, profile.DATASET_SUMMARY_SQL),
    (profile.value_histograms, profile.VALUE_HISTOGRAMS_SQL),
    (profile.boxplot_stats, profile.BOXPLOT_STATS_SQL),
    (profile.duration_threshold_audit, profile.DURATION_THRESHOLD_AUDIT_SQL),
    (profile.coverage_matrix, profile.COVERAGE_MATRIX_SQL),
    (profile.daily_record_counts, profile.DAILY_RECORD_COUNTS_SQL),
    (profile.rolling_record_counts, profile.ROLLING_RECORD_COUNTS_SQL),
    (profile.participant_record_totals, profile.PARTICIPANT_RECORD_TOTALS_SQL),
    (profile.daily_usage_hours, profile.DAILY_USAGE_HOURS_SQL),
    (profile.questionnaire_cooccurrence, profile.QUESTIONNAIRE_COOCCURRENCE_SQL),
    (profile.duplicate_readings, profile.DUPLICATE_READINGS_SQL),
    (profile.run_trim_report, profile.RUN_TRIM_REPORT_SQL),
    (profile.profile_event_log, profile.PROFILE_EVENT_LOG_SQL),
    (evaluation.regression_metrics, evaluation.REGRESSION_METRICS_SQL),
    (evaluation.tolerance_accuracy, evaluation.TOLERANCE_ACCURACY_SQL),
    (evaluation.classification_accuracy, evaluation.CLASSIFICATION_ACCURACY_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.classification_report, evaluation.CLASSIFICATION_REPORT_SQL),
    (evaluation.mean_test_loss, evaluation.MEAN_TEST_LOSS_SQL),
    (evaluation.run_metrics_long, evaluation.RUN_METRICS_LOG_SQL),
    (evaluation.run_metrics_log, evaluation.RUN_METRICS_LOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    got = job(spark, data_dir).toPandas()
    want = duckdb_frame(data_dir, sql)
    assert_same(got, want[list(got.columns)] if set(got.columns) <= set(want.columns) else want)


def test_flagship_row_counts(spark, small_dir):
    rows = mood.trailing_mood_forecast(spark, small_dir)
    assert rows.columns == ["id", "date", "run_start", "last_5day_average_mood", "average_mood", "mood_class"]
    assert rows.count() == len(duckdb_frame(small_dir, mood.TRAILING_MOOD_FORECAST_SQL))
