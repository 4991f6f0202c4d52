"""Column expressions for cleaning and decoding export cells."""

from marquee.functions.dates import is_numeric_year, release_year
from marquee.functions.lists import decode_list, decode_raw, distinct_names, is_unusable
from marquee.functions.numbers import rating, runtime_minutes, whole_number

__all__ = [
    "decode_list",
    "decode_raw",
    "distinct_names",
    "is_numeric_year",
    "is_unusable",
    "rating",
    "release_year",
    "runtime_minutes",
    "whole_number",
]
