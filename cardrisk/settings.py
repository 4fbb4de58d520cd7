"""Names and constants shared by the operators.

Column names follow the stored ledger.  Values that define the detection
method (rule defaults, model sizes, grids) live here so that callers can
see and override them in one place.
"""

from __future__ import annotations

# Stored ledger columns.
TXN_ID = "transaction_id"
TXN_TIME = "transaction_time"
AMOUNT = "amount"
LABEL = "class"
COMPONENTS = [f"v{i}" for i in range(1, 29)]

# Raw feed columns, in the order the feed delivers them.
RAW_TIME = "Time"
RAW_AMOUNT = "Amount"
RAW_LABEL = "Class"
RAW_COMPONENTS = [f"V{i}" for i in range(1, 29)]
RAW_REQUIRED = [RAW_TIME, *RAW_COMPONENTS, RAW_AMOUNT, RAW_LABEL]

# Derived features.
HOUR_OF_DAY = "hour_of_day"
DAY_INDEX = "day_index"
AMOUNT_LOG = "amount_log"
MODEL_FEATURES = [*COMPONENTS, AMOUNT_LOG, HOUR_OF_DAY, DAY_INDEX]

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

# Alert statuses the store accepts.
ALERT_STATUSES = ["New", "Under Review", "Escalated", "Closed"]

# Default detection rules, used when no rule catalogue table is supplied.
# Columns: rule_order, rule_name, alert_type, risk_indicator, weight,
# amount_quantile, max_gap_sec, max_hour_of_day.
DEFAULT_RULES = [
    (1, "rule_high_value", "HIGH_VALUE", "Medium", 0.70, 0.99, None, None),
    (2, "rule_high_value_rapid", "HIGH_VALUE_RAPID", "High", 0.85, 0.90, 1.0, None),
    (3, "rule_night_high_value", "NIGHT_HIGH_VALUE", "Medium", 0.55, 0.95, None, 6.0),
]

# Model settings.
SPLIT_SEED = 42
SPLIT_TRAIN = 0.6
RF_TREES = 150
LR_MAX_ITER = 2000
IF_TREES = 200
IF_MAX_SAMPLES = 256
IF_SEED = 42
ANOMALY_FRACTION = 0.002
TOP_K_LIST = [1, 2, 5, 10, 20, 50, 100, 200]

# Threshold sweep grid: 600 even steps from 0.001 to 0.9999.
GRID_STEPS = 600
GRID_LOW = 0.001
GRID_HIGH = 0.9999

# Model names written by the training job.
LOGISTIC = "logistic_regression"
FOREST = "random_forest"
ANOMALY_SOURCE = "isolation_forest"
ANOMALY_TYPE = "ANOMALY"
