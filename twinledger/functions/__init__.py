"""Column functions: labels, numbers, dates and JSON attributes."""

from twinledger.functions.dates import (date_key, days_between, in_range, parse_date, stamp_for_path,
                                        stamp_for_summary, text_in_range, trailing_window)
from twinledger.functions.json_attrs import json_scalar, json_state, json_value
from twinledger.functions.labels import (LABEL_RULES, LEGACY_LABEL_RULES, Rule, canonical_label, fold_case,
                                         rewrite, strip_chars)
from twinledger.functions.numbers import (METRIC_TYPE, PLAIN_DECIMAL, diff, has_diff, is_plain_number,
                                          nan_to_null, or_zero, to_number)

__all__ = [
    "LABEL_RULES", "LEGACY_LABEL_RULES", "METRIC_TYPE", "PLAIN_DECIMAL", "Rule", "canonical_label",
    "date_key", "days_between", "diff", "fold_case", "has_diff", "in_range", "is_plain_number",
    "json_scalar", "json_state", "json_value", "nan_to_null", "or_zero", "parse_date", "rewrite",
    "stamp_for_path", "stamp_for_summary", "strip_chars", "text_in_range", "to_number", "trailing_window",
]
