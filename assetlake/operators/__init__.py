"""Table-level building blocks: snapshots and lags, joins, nesting, key checks, quality checks."""

from assetlake.operators.joins import (align, align_grouped, enrich, forward_band, one_per_key,
                                       merge_preferring, priority_union)
from assetlake.operators.keys import split_by_key
from assetlake.operators.nest import collect_map, collect_objects
from assetlake.operators.snapshot import (Lag, first_rows_per_key, last_rows_per_key, latest_per_key,
                                          latest_with_lags, table_latest, table_max, with_lags)

__all__ = ["align", "align_grouped", "enrich", "forward_band", "merge_preferring", "one_per_key", "priority_union",
           "split_by_key", "collect_map", "collect_objects", "Lag", "first_rows_per_key", "last_rows_per_key",
           "latest_per_key", "latest_with_lags", "table_latest", "table_max", "with_lags"]
