"""Column expressions shared by the feature tables."""

from assetlake.functions.numeric import (impute_fdv, pct_change, return_since, round_half_up, to_fixed,
                                         to_whole, trend, zero_to_null)
from assetlake.functions.text import (clean_platforms, first_url, horizon_label, json_string_array, prefixed,
                                      sentinel_to_null)

__all__ = ["impute_fdv", "pct_change", "return_since", "round_half_up", "to_fixed", "to_whole", "trend",
           "zero_to_null", "clean_platforms", "first_url", "horizon_label", "json_string_array", "prefixed",
           "sentinel_to_null"]
