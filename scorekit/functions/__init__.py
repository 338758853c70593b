"""Scalar column functions: parsing text-held numbers, sentinels, thresholds."""

from scorekit.functions.parsing import (
    DECIMAL_PATTERN, EXPERIMENT_DEFAULT, INTEGER_PATTERN, MISSING_TOKENS,
    TRAINING_MISSING, cast_with_default, cell_state, coerce_and_fill,
    feature_value, is_missing_token, parse_decimal, remap_zero,
    string_to_double, string_to_int, threshold_score, trimmed)
