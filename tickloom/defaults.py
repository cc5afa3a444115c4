"""Default settings for bars, features, labels and model training."""

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

BAR_MS = 100

# Indicator settings, in number of bars.
RSI_PERIOD = 14
VOLATILITY_WINDOW = 100
LAGS = 10

# Feature name -> (source indicator, fixed factor that scales it to roughly unit magnitude).
FEATURE_SCALES = {
    "rsi_norm": ("rsi", 0.01),
    "log_ret_norm": ("log_return", 1_000.0),
    "vol_norm": ("volatility", 1_000_000.0),
    "ofi_norm": ("ofi", 1.0),
}
FEATURES = tuple(f"{name}_lag_{lag}" for lag in range(LAGS) for name in FEATURE_SCALES)
FEATURE_LIMIT = 5.0

# The label indicates whether the return over the next LOOKAHEAD bars exceeds LABEL_THRESHOLD in either direction.
LOOKAHEAD = 50
LABEL_THRESHOLD = 0.0005
LOOKAHEAD_MS = LOOKAHEAD * BAR_MS

WAIT, BUY, SELL = LABELS = (0, 1, 2)
CLASS_NAMES = ("wait", "buy", "sell")
CLASS_WEIGHTS = (1.0, 5.0, 5.0)

# Inclusive range of training years, and the fraction of their months held out for validation.
TRAINING_YEARS = (2017, 2019)
VALIDATION_SHARE = 0.1
BATCH_SIZE = 4_096
EPOCHS = 5
