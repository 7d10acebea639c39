"""Every job by name, for the command-line runner and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keelson.plans import assessment, explore, features, intake, modeling, validation

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "age_band_transport_rate": explore.age_band_transport_rate,
    "split_fields": explore.split_fields,
    "key_prefix": explore.key_prefix_job,
    "last_token": explore.last_token_job,
    "row_total": explore.row_total_job,
    "group_size": explore.group_size_job,
    "threshold_flags": explore.threshold_flags,
    "bin_labels": explore.bin_labels,
    "cast_columns": explore.cast_columns,
    "fill_where": explore.fill_where,
    "fill_constant": explore.fill_constant,
    "fill_group_mode": explore.fill_group_mode,
    "select_features": explore.select_features,
    "filter_rows": explore.filter_rows,
    "union_splits": explore.union_splits,
    "key_difference": explore.key_difference,
    "top_k": explore.top_k,
    "preview_rows": explore.preview_rows,
    "crosstab_share": explore.crosstab_share,
    "count_by_category": explore.count_by_category,
    "class_distribution": explore.class_distribution,
    "correlation_matrix": explore.correlation_matrix,
    "density_by_class": explore.density_by_class,
    "table_profile": explore.table_profile,
    "accuracy": explore.accuracy,
    "confusion_matrix": explore.confusion_matrix,
    "classification_report": explore.classification_report,
    "compare_models": explore.compare_models,
    "one_hot_drop_first": explore.one_hot_drop_first,
    "one_hot_shared": explore.one_hot_shared,
    "one_hot_ignore_unknown": explore.one_hot_ignore_unknown,
    "csv_sink": explore.csv_sink,
    "manifest_drift": explore.manifest_drift,
    "quarantine_manifest": intake.quarantine_manifest,
    "feature_build": features.feature_build,
    "export_gate": features.export_gate,
    "fit_fill_stats": features.fit_fill_stats,
    "approx_fill_stats": features.approx_fill_stats,
    "apply_fill_stats": features.apply_fill_stats,
    "linear_features": features.linear_features,
    "standardize": features.standardize,
    "interactions": features.interactions_job,
    "baseline_features": features.baseline_features,
    "one_hot_decode": features.one_hot_decode_job,
    "label_rate_by_group": features.label_rate_by_group,
    "target_correlation": features.target_correlation,
    "report_profile": features.report_profile,
    "align_on_key": features.align_on_key,
    "check_shape": validation.check_shape,
    "check_row_identity": validation.check_row_identity,
    "check_target": validation.check_target,
    "check_parsed_fields": validation.check_parsed_fields,
    "check_derived_key": validation.check_derived_key,
    "check_implication": validation.check_implication,
    "check_one_hot": validation.check_one_hot,
    "check_ranges": validation.check_ranges,
    "validate_features": validation.validate_features,
    "holdout_split": modeling.holdout_split,
    "stratified_folds": modeling.stratified_folds,
    "random_forest": modeling.random_forest,
    "holdout_forest_metrics": modeling.holdout_forest_metrics,
    "holdout_curves": modeling.holdout_curves,
    "saved_model_scoring": modeling.saved_model_scoring,
    "feature_importance": modeling.feature_importance,
    "batch_predict": modeling.batch_predict,
    "baseline_forest_run": modeling.baseline_forest_run,
    "logistic_regression": modeling.logistic_regression,
    "logistic_interactions": modeling.logistic_interactions,
    "tune_logistic": modeling.tune_logistic,
    "logistic_study": modeling.logistic_study,
    "fill_quality": assessment.fill_quality,
    "error_segments": assessment.error_segments,
    "unseen_groups": assessment.unseen_groups,
    "choose_model": assessment.choose_model,
    "tune_forest": modeling.tune_forest_on,
}
