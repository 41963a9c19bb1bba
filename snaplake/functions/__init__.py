"""Column expressions: all native Spark expressions, no Python UDFs."""

from snaplake.functions.dates import is_release_folder, parse_mdy, release_date
from snaplake.functions.numbers import (
    NUMBER_PATTERN,
    coerce_numeric,
    exact,
    is_number,
    mean_half_even,
    ratio_half_even,
    round_half_up,
)
from snaplake.functions.text import (
    WHITESPACE,
    canonical_id,
    file_name,
    normalize_name,
    normalize_name_py,
    parent_path,
    split_header,
    strip_title,
    strip_whitespace,
    table_name_from_file,
    title_case,
    unquote,
)

__all__ = [
    "NUMBER_PATTERN",
    "WHITESPACE",
    "canonical_id",
    "coerce_numeric",
    "exact",
    "file_name",
    "is_number",
    "is_release_folder",
    "mean_half_even",
    "normalize_name",
    "normalize_name_py",
    "parent_path",
    "parse_mdy",
    "ratio_half_even",
    "release_date",
    "round_half_up",
    "split_header",
    "strip_title",
    "strip_whitespace",
    "table_name_from_file",
    "title_case",
    "unquote",
]
