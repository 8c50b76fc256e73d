"""Names and default settings shared by the operators.

Defaults of the report and dashboard runs:
lags of 1, 7 and 30 observations, rolling windows of 7 and 30 rows, an
80/20 chronological holdout (report) or a 90-day date holdout (dashboard),
and a 90-day forecast horizon.
"""

from __future__ import annotations

# Columns of a clean order line, in output order.
CLEAN_COLUMNS = (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "segment", "city", "state", "region", "product_id", "category",
    "sub_category", "product_name", "sales", "quantity", "discount", "profit",
)
DATE_COLUMNS = ("order_date", "ship_date")
NUMBER_COLUMNS = ("sales", "quantity", "discount", "profit")

# Money and quantities are kept exact; sums widen to DECIMAL(28,4).
NUMBER_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"

# Accepted date layouts of the order export (Spark datetime patterns).
DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd")

# The 17 model features, in the order the models consume them.
FEATURE_COLUMNS = (
    "day", "month", "year", "dayofweek", "quarter", "dayofyear", "weekofyear",
    "is_weekend", "month_sin", "month_cos", "lag_1", "lag_7", "lag_30",
    "rolling_mean_7", "rolling_mean_30", "rolling_std_7", "trend",
)
# Features that do not contain the day's own sales.
KNOWN_BEFORE = ("dayofweek", "month_sin", "month_cos", "lag_1", "lag_7", "lag_30", "trend")
LAGS = (1, 7, 30)
MEAN_WINDOWS = (7, 30)
STD_WINDOW = 7
# Rows at the start of a series without a complete feature set.
WARMUP = max(max(LAGS), max(MEAN_WINDOWS), STD_WINDOW)

TRAIN_FRACTION = 0.8
HOLDOUT_DAYS = 90
RECENT_DAYS = 180
HORIZON = 90
BAND_WIDTH = 1.5
MOVING_AVERAGE_ROWS = 7
# A forecast reads WARMUP values back from the trimmed history.
MIN_FORECAST_DAYS = 2 * WARMUP

# Largest exported model (node arrays, in bytes) shipped to the forecasting
# tasks. A tree ensemble has at most trees * (2^(depth+1) - 1) nodes of
# 40 bytes, so 200 trees of depth 12 stay under 66 MB.
MAX_MODEL_BYTES = 512 * 1024 * 1024
