"""Column names and schemas of the input tables."""

# Impression log columns, in source order.
CATEGORICALS = (
    "c1",
    "banner_pos",
    "site_id",
    "site_domain",
    "site_category",
    "app_id",
    "app_domain",
    "app_category",
    "device_id",
    "device_ip",
    "device_model",
    "device_type",
    "device_conn_type",
)
NUMERICS = ("c14", "c15", "c16", "c17", "c18", "c19", "c20", "c21")
REQUIRED_FIELDS = ("hour", *CATEGORICALS, *NUMERICS)
FIELDS = ("id", "click", *REQUIRED_FIELDS)

TIME_FEATURES = ("hour_of_day", "day_of_week")

# Model input columns by feature group.
INPUT_GROUPS = {
    "site": ("site_id", "site_domain", "site_category"),
    "app": ("app_id", "app_domain", "app_category"),
    "device": (
        "device_id",
        "device_ip",
        "device_model",
        "device_type",
        "device_conn_type",
    ),
    "placement": ("c1", "banner_pos"),
    "numerics": NUMERICS,
    "time": TIME_FEATURES,
}

# Placeholder for null or empty categorical values.
MISSING_LEVEL = "missing"

# Tag that identifies sweep trials in the run log.
SWEEP_TAG = "sweep"

# Maps each hyperparameter's column name to its key in the run config.
HYPERPARAMETER_KEYS = {
    "hash_bins": "hash_bins",
    "reg_param": "regParam",
    "elastic_net_param": "elasticNetParam",
    "max_iter": "maxIter",
    "sample_fraction": "sample_fraction",
}


def string_columns_ddl(column_names: tuple[str, ...]) -> str:
    """Build a DDL schema that declares each column as a string."""
    return ", ".join(f"{name} string" for name in column_names)


TABLE_SCHEMAS = {
    "impressions": f"{string_columns_ddl(FIELDS)}, received_at timestamp_ntz",
    "scoring_impressions": (
        f"id string, {string_columns_ddl(REQUIRED_FIELDS)}, "
        "hour_of_day int, day_of_week int, received_at timestamp_ntz"
    ),
    "csv_lines": "file_name string, line_no bigint, line_text string",
    "saved_models": (
        "model_id bigint, saved_at timestamp_ntz, hash_bins int, intercept double, "
        "reg_param double, elastic_net_param double, max_iter int, "
        "train_pos bigint, train_neg bigint"
    ),
    "model_weights": "model_id bigint, slot int, weight double",
    "trial_runs": (
        "run_id string, name string, sweep_id string, tags array<string>, "
        "config map<string,double>, summary map<string,double>, created_at string"
    ),
    "metric_logs": (
        "run_id string, step int, metric string, metric_value double, logged_at timestamp_ntz"
    ),
    "holdout_scores": "run_id string, id string, label double, probability double",
    "submissions": "run_id string, id string, click double",
    "click_reports": "id string, received_at timestamp_ntz",
}
