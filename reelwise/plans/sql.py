"""CTEs and expressions shared by the DuckDB reference queries."""

IS_VALID_RATING = "user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)"

WHITE_SPACE = r"\t-\r\x{85}\p{Z}"

DOT = "list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[])"

HISTORY = f"history AS (SELECT * FROM ratings WHERE {IS_VALID_RATING})"

NEWCOMERS = f"newcomers AS (SELECT * FROM newcomer_ratings WHERE {IS_VALID_RATING})"

LATEST = f"""latest AS (
    SELECT user_id, item_id, arg_max(rating, seq) AS rating, max(seq) AS seq
    FROM rating_updates WHERE {IS_VALID_RATING} GROUP BY user_id, item_id)"""

MERGED = f"""{HISTORY}, {LATEST}, merged AS (
    SELECT user_id, item_id, rating, NULL::BIGINT AS seq
    FROM history ANTI JOIN latest USING (user_id, item_id)
    UNION ALL SELECT * FROM latest)"""

STATS = f"""{HISTORY}, stats AS (
    SELECT item_id, count(*) AS rating_count, avg(rating) AS avg_rating
    FROM history GROUP BY item_id)"""

ELIGIBLE = f"""{STATS}, eligible AS (
    SELECT item_id, title, rating_count, avg_rating
    FROM stats JOIN movies USING (item_id) WHERE rating_count >= 25)"""

SCORED = f"""{HISTORY}, scored AS (
    SELECT h.*, {DOT} AS prediction, pow(rating - prediction, 2) AS squared_error
    FROM history h
    LEFT JOIN user_factors u USING (user_id) LEFT JOIN item_factors i USING (item_id))"""

LISTS = f"""{ELIGIBLE}, candidates AS (
    SELECT u.user_id, i.item_id, {DOT} AS prediction
    FROM user_factors u, (SELECT * FROM item_factors SEMI JOIN eligible USING (item_id)) i
    WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.user_id = u.user_id AND h.item_id = i.item_id)
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, item_id))::INT
        AS position
    FROM candidates QUALIFY position <= 25
), lists AS (
    SELECT user_id, position, item_id, title, prediction, rating_count
    FROM ranked JOIN eligible USING (item_id))"""


def leading_integer(text: str) -> str:
    """Return a SQL expression that parses the leading 64-bit integer in `text`."""
    return f"TRY_CAST(regexp_extract({text}, '^[{WHITE_SPACE}]*([+-]?[0-9]+)', 1) AS BIGINT)"


def leading_decimal(text: str) -> str:
    """Return a SQL expression that parses the leading decimal number in `text`."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return (
        f"TRY_CAST(regexp_extract({text}, '^[{WHITE_SPACE}]*({pattern})', 1) AS DOUBLE)"
    )


def words(text: str) -> str:
    """Return a SQL expression that tokenizes `text` into a list of lowercase words."""
    tokens = rf"regexp_split_to_array(lower({text}), '[ \r\n]')"
    return f"list_filter({tokens}, lambda piece: regexp_matches(piece, '[^{WHITE_SPACE}]'))"


def lines_with_header_flag(table: str) -> str:
    """Return a CTE named `marked` that adds an `is_header` flag to the lines in `table`."""
    first_line = "first_value(line_text) OVER (PARTITION BY file_name ORDER BY line_no)"
    return f"marked AS (SELECT *, line_text = {first_line} AS is_header FROM {table})"


PARSED_RATINGS = f"""{lines_with_header_flag("rating_lines")}, parsed AS (
    SELECT *,
        {leading_integer("split_part(line_text, ',', 1)")} AS user_id,
        {leading_integer("split_part(line_text, ',', 2)")} AS item_id,
        {leading_decimal("split_part(line_text, ',', 3)")} AS rating,
        coalesce({IS_VALID_RATING}, false) AS readable
    FROM marked)"""

PARSED_CATALOG = f"""{lines_with_header_flag("movie_lines")}, parsed AS (
    SELECT *, {leading_integer("line_text")} AS item_id,
        if(contains(line_text, ','), line_text[strpos(line_text, ',') + 1:], NULL) AS rest,
        CASE WHEN rest[1] <> '"' THEN split_part(rest, ',', 1)
            WHEN regexp_matches(rest, '^"([^"]|"")*"(,|$)')
            THEN replace(regexp_extract(rest, '^"(([^"]|"")*)"(,|$)', 1), '""', '"') END AS title,
        item_id IS NOT NULL AND title IS NOT NULL AS readable
    FROM marked)"""
