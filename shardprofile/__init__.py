"""Column profiles of CSV landings on Spark.

Profiles summarise text columns (values concatenated in order, exact distinct
count, total count) and numeric columns (sum, average, minimum, maximum,
count) in one scan, built only from Spark's own aggregates.  Profiles of
shards merge into the profile of the whole table.
"""

from shardprofile.functions.numbers import parse_number
from shardprofile.functions.profiles import numeric_profile, numeric_summary, string_profile, string_summary
from shardprofile.operators.profile import profile, profile_summaries, record_count

__all__ = [
    "numeric_profile",
    "numeric_summary",
    "parse_number",
    "profile",
    "profile_summaries",
    "record_count",
    "string_profile",
    "string_summary",
]
