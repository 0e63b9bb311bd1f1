"""Shared DuckDB SQL fragments for the ``*_SQL`` reference statements."""

WHITESPACE_TOKEN_REGEX = r"'[^ \t\n\r\f]+'"
SCRIPT_RUN_REGEX = r"'\p{Han}+|(?:[^\P{L}\p{Han}]|[^\P{M}\p{Han}]|[^\P{N}\p{Han}])+'"
HAN_RUN_REGEX = r"'\p{Han}+'"


def trim(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def split_fields(expr: str, separator: str = "chr(9)") -> str:
    return f"string_split(rtrim({expr}, {separator}), {separator})"


def parse_integer(expr: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {sql_type}) END"


def utc_date(timestamp_expr: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp_expr})) AS DATE)"


def replace_noise(expr: str, replacement: str = "") -> str:
    """Build an expression that replaces matches of each noise pattern in order. Requires :data:`PATTERN_CTES`."""
    return f"""list_reduce(
        list_prepend({expr}, (SELECT list(regex ORDER BY pattern_no) FROM patterns)),
        lambda current, regex: regexp_replace(current, regex, '{replacement}', 'g'))"""


def build_segmentation_ctes(source: str, text_expr: str) -> str:
    """Build recursive CTEs ending in ``phrases``, which adds ``words`` and ``phrase`` columns to ``source``.

    The intermediate CTE ``tokens`` holds the script runs of each text, and ``pieces`` the segments of each Han run.
    """
    return f"""{PATTERN_CTES},
texts AS MATERIALIZED (SELECT *, {text_expr} AS text FROM {source}),
tokens AS (
    SELECT text, unnest(runs) AS token, generate_subscripts(runs, 1) AS token_no
    FROM (SELECT DISTINCT text, regexp_extract_all(text, {SCRIPT_RUN_REGEX}) AS runs FROM texts)
),
longest AS MATERIALIZED (
    SELECT token, start, coalesce(max(length(word)), 1) AS size
    FROM (
        SELECT token, unnest(generate_series(1, length(token))) AS start
        FROM (SELECT DISTINCT token FROM tokens WHERE regexp_full_match(token, {HAN_RUN_REGEX}))
    )
    LEFT JOIN segment_words
        ON left(word, 2) = substr(token, start, 2) AND word = substr(token, start, length(word))
    GROUP BY ALL
),
pieces AS (
    SELECT * FROM longest WHERE start = 1
    UNION ALL
    SELECT longest.* FROM pieces JOIN longest
        ON longest.token = pieces.token AND longest.start = pieces.start + pieces.size
),
cut AS (
    SELECT text, list(coalesce(substr(token, start, size), token) ORDER BY token_no, start) AS found
    FROM tokens LEFT JOIN pieces USING (token) GROUP BY text
),
phrases AS (
    SELECT texts.*, coalesce(found, []) AS words, coalesce(array_to_string(found, ' '), '') AS phrase
    FROM texts LEFT JOIN cut USING (text)
)"""


PATTERN_CTES = """patterns AS (
    SELECT regex, min(pattern_no) AS pattern_no FROM skip_patterns WHERE regex <> '' GROUP BY regex
)"""

CATEGORY_LINE_CTES = f"""parsed AS (
    SELECT *, len(f) AS field_count,
        {parse_integer("f[1]", "BIGINT")} AS cat_id,
        {parse_integer("f[2]", "BIGINT")} AS parent_cat_id,
        {parse_integer("f[3]", "INTEGER")} AS shop_id,
        {trim("f[4]")} AS cat_name
    FROM (SELECT *, {split_fields("line_text")} AS f FROM category_lines)
),
accepted AS (SELECT * FROM parsed WHERE field_count = 4),
shop_lines AS (SELECT * FROM accepted WHERE shop_id IS NOT NULL),
records AS (SELECT * FROM shop_lines WHERE cat_id IS NOT NULL AND parent_cat_id IS NOT NULL)"""

COMMODITY_CTES = f"""wide AS (
    SELECT *, {parse_integer("f[1]", "BIGINT")} AS commodity_id
    FROM (SELECT *, {split_fields("record_text", "chr(1)")} AS f FROM commodity_records)
),
commodities AS (
    SELECT *, f[61] AS level_1, f[62] AS level_2, f[63] || f[64] || f[65] AS level_3,
        level_1 || '/' || level_2 || '/' || level_3 AS path
    FROM wide WHERE len(f) >= 65 AND commodity_id IS NOT NULL
)"""

CLEAN_NAME_CTES = f"""{PATTERN_CTES},
cleaned AS MATERIALIZED (SELECT *, {trim(replace_noise("lower(cat_name)"))} AS clean_name FROM shop_categories),
names AS (SELECT * FROM cleaned WHERE clean_name <> '')"""

DENOISED_NAME_EXPR = replace_noise(trim("cat_name"), " ")
DENOISED_LOWER_NAME_EXPR = replace_noise(trim("lower(cat_name)"), " ")

WORD_COUNT_CTES = f"""{build_segmentation_ctes("shop_categories", DENOISED_LOWER_NAME_EXPR)},
occurrences AS (SELECT shop_id, unnest(words) AS word FROM phrases),
counts AS (SELECT shop_id, word, count(*) AS cnt FROM occurrences WHERE shop_id IS NOT NULL GROUP BY ALL)"""

DOCUMENT_AGG_EXPR = "coalesce(string_agg(nullif(phrase, ''), ' ' ORDER BY phrase), '')"
