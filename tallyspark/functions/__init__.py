"""Column expressions shared by the jobs. All are built-in Spark expressions, so they stay in generated code."""

from tallyspark.functions.medals import MEDALS, is_medal, medal_counts, medal_flag, medal_of, raw_value_is
from tallyspark.functions.text import (
    added_on,
    coerce_to_array,
    collapse_singletons,
    decimal_or_null,
    digits_to_int,
    integer_or_null,
    split_date,
    split_list,
    trim_ws,
    unquote,
    whole_word_match,
)

__all__ = [
    "MEDALS",
    "added_on",
    "coerce_to_array",
    "collapse_singletons",
    "decimal_or_null",
    "digits_to_int",
    "integer_or_null",
    "is_medal",
    "medal_counts",
    "medal_flag",
    "medal_of",
    "raw_value_is",
    "split_date",
    "split_list",
    "trim_ws",
    "unquote",
    "whole_word_match",
]
