"""Column expressions shared by all jobs (pure JVM built-ins, whole-stage codegen friendly)."""

from feedscope.functions.columns import (
    count_action, ctr, ctr_percent, gender_label, label_or_unknown, rounded_ctr, safe_ratio,
)
from feedscope.functions.stats import (
    hash_index, normal_two_sided_p, student_t_two_sided_p,
    welch_columns,
)
from feedscope.functions.time import (
    between_instants, day_start, floor_to_bucket, parse_day, parse_instant, utc_bucket_start,
    utc_day, utc_week_start, week_start_of_date,
)

__all__ = [
    "count_action", "ctr", "ctr_percent", "gender_label", "label_or_unknown",
    "rounded_ctr", "safe_ratio",
    "hash_index", "normal_two_sided_p",
    "student_t_two_sided_p", "welch_columns",
    "between_instants", "day_start", "floor_to_bucket", "parse_day", "parse_instant",
    "utc_bucket_start", "utc_day", "utc_week_start", "week_start_of_date",
]
