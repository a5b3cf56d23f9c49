"""Parse raw CSV lines into typed rows.

Input files are often several exports concatenated, so a header can recur anywhere in a file:
every line equal to its file's first line counts as a header. Spark's CSV reader supports neither
this nor numbers with trailing text, so lines are parsed with column expressions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    regexp_extract,
    replace,
    split,
    substring_index,
    when,
)

from reelwise.functions.numbers import leading_decimal, leading_integer
from reelwise.functions.text import shown_title
from reelwise.operators.ratings import rejection_reason
from reelwise.operators.relational import skew_aware_join
from reelwise.scratch import materialize
from reelwise.sources.files import get_first_lines

# Matches a leading quoted field whose closing quote is followed by a comma or the end of the string.
_QUOTED_FIELD = r'^"((?:[^"]++|"")*+)"(?:,|\z)'


def mark_headers(lines: DataFrame) -> DataFrame:
    """Add `is_header`. The join key includes the line text so that a huge file is not a hot key."""
    headers = materialize(get_first_lines(lines)).withColumn("is_header", lit(True))
    return skew_aware_join(lines, headers, ["file_name", "line_text"], "left").fillna(
        {"is_header": False}
    )


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop every line that equals the first line of its file."""
    return mark_headers(lines).filter("NOT is_header").drop("is_header")


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Add `user_id`, `item_id` and `rating`, plus a rejection `reason` for invalid lines.

    The values are parsed from the numeric prefixes of the first three comma-separated fields.
    """
    return (
        lines.withColumn("fields", split("line_text", ",", 4))
        .withColumns(
            {
                "user_id": leading_integer(get("fields", 0)),
                "item_id": leading_integer(get("fields", 1)),
                "rating": leading_decimal(get("fields", 2)),
            }
        )
        .withColumn("reason", rejection_reason())
        .drop("fields")
    )


def parse_catalog(lines: DataFrame) -> DataFrame:
    """Add `item_id` and `title`, plus a rejection `reason` for invalid lines.

    A quoted title keeps its commas, and doubled quotes inside it are unescaped.
    """
    remainder = get(split("line_text", ",", 2), 1)
    unquoted = replace(regexp_extract(remainder, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    title = when(~remainder.startswith('"'), substring_index(remainder, ",", 1)).when(
        remainder.rlike(_QUOTED_FIELD), unquoted
    )
    reason = (
        when(isnull("item_id"), "no_item_id")
        .when(~col("line_text").contains(","), "no_title")
        .when(isnull("title"), "unclosed_quote")
    )
    parsed = lines.withColumns(
        {"item_id": leading_integer("line_text"), "title": title}
    )
    return parsed.withColumn("reason", reason)


def comma_split_titles(lines: DataFrame) -> DataFrame:
    """Add `item_id` and the raw and display titles from a naive comma split that ignores quotes."""
    raw_title = get(split("line_text", ",", 3), 1)
    return lines.withColumns(
        {
            "item_id": leading_integer("line_text"),
            "raw_title": raw_title,
            "shown_title": shown_title(raw_title),
        }
    )


def audit_files(parsed: DataFrame) -> DataFrame:
    """Count each file's header, accepted and rejected lines, given parsed lines with `is_header`.

    `header_is_data` flags a file without a header, whose first record would be dropped on load.
    """
    is_header = col("is_header")
    is_valid = isnull("reason")
    return parsed.groupBy("file_name", "dataset").agg(
        count("*").alias("n_lines"),
        count_if(is_header).alias("n_header"),
        count_if(~is_header & is_valid).alias("n_accepted"),
        count_if(~is_header & ~is_valid).alias("n_rejected"),
        bool_or(is_header & is_valid).alias("header_is_data"),
    )
