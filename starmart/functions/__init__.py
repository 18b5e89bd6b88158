"""Column expressions shared by the jobs. All are built-in Spark functions, so they
run inside whole-stage code generation with no Python in the data path."""

from starmart.functions.dates import decade_label, normalize_date_text, parse_ymd
from starmart.functions.keys import row_digest, surrogate_id
from starmart.functions.text import (
    clean_company,
    full_name,
    match_key,
    move_article,
    split_list,
    standardize_title,
    strip_suffix,
)

__all__ = [
    "clean_company",
    "decade_label",
    "full_name",
    "match_key",
    "move_article",
    "normalize_date_text",
    "parse_ymd",
    "row_digest",
    "split_list",
    "standardize_title",
    "strip_suffix",
    "surrogate_id",
]
