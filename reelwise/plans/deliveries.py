"""Data quality checks on delivered CSV files, using the tables that hold their raw lines."""

from pyspark.sql import DataFrame, SparkSession

from reelwise.operators import parsing, statistics
from reelwise.plans import sql
from reelwise.sources.tables import read_table


def audit_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count header, accepted and rejected lines per rating file to show what a load would drop."""
    lines = parsing.mark_headers(read_table(spark, data_dir, "rating_lines"))
    return parsing.audit_files(parsing.parse_ratings(lines))


AUDIT_RATING_FILES_SQL = f"""
WITH {sql.PARSED_RATINGS}
SELECT file_name, dataset, count(*) AS n_lines,
    count(*) FILTER (is_header) AS n_header,
    count(*) FILTER (NOT is_header AND readable) AS n_accepted,
    count(*) FILTER (NOT is_header AND NOT readable) AS n_rejected,
    arg_min(readable, line_no) AS header_is_data
FROM parsed GROUP BY file_name, dataset
"""


def comma_split_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each catalog line's title with a naive comma split that ignores CSV quoting."""
    lines = parsing.drop_headers(read_table(spark, data_dir, "movie_lines"))
    titles = parsing.comma_split_titles(lines)
    return titles.select("file_name", "line_no", "item_id", "raw_title", "shown_title")


COMMA_SPLIT_TITLES_SQL = f"""
WITH {sql.lines_with_header_flag("movie_lines")}
SELECT file_name, line_no, {sql.leading_integer("line_text")} AS item_id,
    string_split(line_text, ',')[2] AS raw_title,
    if(raw_title[1] = '"', raw_title[2:], raw_title) AS shown_title
FROM marked WHERE NOT is_header
"""


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies in a delivery that have ratings but no title, or have multiple titles.

    Movies without a title can never be recommended. For movies with multiple titles, only one
    title is kept at startup.
    """
    ratings, titles = (
        parse(parsing.drop_headers(read_table(spark, data_dir, table_name))).filter(
            "reason IS NULL"
        )
        for parse, table_name in (
            (parsing.parse_ratings, "rating_lines"),
            (parsing.parse_catalog, "movie_lines"),
        )
    )
    return statistics.find_catalog_gaps(ratings, titles)


CATALOG_GAPS_SQL = f"""
SELECT dataset, item_id, count(DISTINCT title) AS n_titles, count(rating) AS rating_count
FROM ((WITH {sql.PARSED_RATINGS} FROM parsed) UNION ALL BY NAME
    (WITH {sql.PARSED_CATALOG} FROM parsed))
WHERE readable AND NOT is_header GROUP BY dataset, item_id HAVING n_titles <> 1
"""
