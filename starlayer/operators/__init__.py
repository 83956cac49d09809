"""DataFrame-to-DataFrame operators. Each takes column names as arguments and composes
with ``DataFrame.transform``; none collects data rows to the driver."""

from starlayer.operators.keys import assign_consecutive_keys, with_unique_row_id
from starlayer.operators.lookup import as_of_join, lookup_key
from starlayer.operators.merge import assert_unique_keys, merge_upsert
from starlayer.operators.quality import keep_passing, violation_counts
from starlayer.operators.ranking import add_rankings, top_with_ties, with_group_prefix
from starlayer.operators.scd import current_versions, scd1_apply_loads, scd2_history, versions_as_of
from starlayer.operators.versions import (
    assert_one_row_per_key,
    classify_changes,
    latest_per_key,
)

__all__ = [
    "add_rankings",
    "as_of_join",
    "assert_one_row_per_key",
    "assert_unique_keys",
    "assign_consecutive_keys",
    "classify_changes",
    "current_versions",
    "keep_passing",
    "latest_per_key",
    "lookup_key",
    "merge_upsert",
    "scd1_apply_loads",
    "scd2_history",
    "top_with_ties",
    "versions_as_of",
    "violation_counts",
    "with_group_prefix",
    "with_unique_row_id",
]
