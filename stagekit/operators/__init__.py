"""DataFrame operators: checks, key aggregations, profiles, previews, sketches and graph walks."""

from stagekit.operators.checks import (
    all_null_rows,
    failing_measure_rows,
    flag_parent,
    lookup_join,
    matched_rows,
    null_key_rows,
    orphan_rows,
    parent_keys,
    passing_orphan_rows,
    positive_measure_rows,
    rows_with_parent,
    subtract_rejects,
)
from stagekit.operators.columns import preview, project_columns, replace_columns
from stagekit.operators.keys import (
    duplicate_keys,
    exact_duplicate_count,
    key_counts,
    key_profile,
    null_profile,
    repeat_conflicts,
)
from stagekit.operators.records import bad_records, lines_frame, split_record

__all__ = [
    "all_null_rows",
    "bad_records",
    "lines_frame",
    "preview",
    "project_columns",
    "replace_columns",
    "split_record",
    "duplicate_keys",
    "exact_duplicate_count",
    "failing_measure_rows",
    "flag_parent",
    "key_counts",
    "key_profile",
    "lookup_join",
    "matched_rows",
    "null_key_rows",
    "null_profile",
    "orphan_rows",
    "parent_keys",
    "passing_orphan_rows",
    "positive_measure_rows",
    "repeat_conflicts",
    "rows_with_parent",
    "subtract_rejects",
]
