"""Column vocabulary and default thresholds shared by every module."""

from __future__ import annotations

from dataclasses import dataclass

# Raw file columns in file order; the daily file header must be exactly this list.
RAW_COLUMNS = ["datetime", "CellID", "countrycode", "smsin", "smsout", "callin", "callout", "internet"]
RAW_MEASURES = ["smsin", "smsout", "callin", "callout", "internet"]

# Canonical measure names, aligned with RAW_MEASURES.
MEASURES = ["sms_in", "sms_out", "call_in", "call_out", "internet_activity"]
TOTALS = ["total_sms", "total_calls", "total_activity"]

# Daily file names accepted by the landing-zone gate.
DAILY_FILE_PATTERN = r"^sms-call-internet-mi-\d{4}-\d{2}-\d{2}\.csv$"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

FEATURE_COLUMNS = [
    "avg_activity",
    "activity_growth",
    "active_hours",
    "peak_ratio",
    "variability",
    "internet_share",
]

MODEL_VERSION = "1.0"


@dataclass(frozen=True)
class Thresholds:
    """Defaults of every tunable rule; each operator also takes them as arguments."""

    valid_grid_min: int = 1
    valid_grid_max: int = 10000
    floor_quantile: float = 0.25
    high_activity_factor: float = 2.0
    drop_factor: float = 0.5
    spike_factor: float = 1.5
    label_quantile: float = 0.75
    anomaly_flag_score: float = 0.3
    anomaly_high_score: float = 3.0
    risk_high: float = 0.7
    risk_attention: float = 0.4
    severity_critical: float = 5000.0
    severity_high: float = 3000.0
    split_fraction: float = 0.7
    recent_hours: int = 23
    base_from_hours: int = 168
    base_to_hours: int = 24


DEFAULTS = Thresholds()
