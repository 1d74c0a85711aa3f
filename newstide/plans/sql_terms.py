"""DuckDB SQL expressions and subqueries shared by the queries' ``*_SQL`` statements."""

from newstide.functions.normalization import EXTRA_STOP_WORDS
from newstide.schemas import SLICE_COLUMNS

WHITESPACE_CHARS = r" \t\n\x0B\f\r"


def clean_text(text: str) -> str:
    separated = f"regexp_replace({text}, '[''’]s|-', ' ', 'g')"
    return f"regexp_replace({separated}, '[^A-Za-z0-9_{WHITESPACE_CHARS}]', '', 'g')"


def words(text: str) -> str:
    return f"coalesce(regexp_extract_all(lower({clean_text(text)}), '[^{WHITESPACE_CHARS}]+'), [])"


def finite_or_null(score: str) -> str:
    return f"(CASE WHEN isfinite({score}) THEN {score} END)"


def texts(table: str = "news") -> str:
    """Build a subquery that unpivots title and headline into one ``text`` row per item and field."""
    return f"""(SELECT *, 'title' AS field, title AS text FROM {table}
        UNION ALL SELECT *, 'headline', headline FROM {table})"""


def word_occurrences(table: str = "news") -> str:
    """Build a subquery with one row per occurrence of a ``word`` in a field."""
    return f"(SELECT *, unnest({words('text')}) AS word FROM {texts(table)})"


def top_words(table: str = "news") -> str:
    """Build a subquery for the 100 most frequent words per field and topic."""
    return f"""(SELECT field, topic, word, count(*) AS count, count(DISTINCT id_link) AS n_items,
            row_number() OVER (PARTITION BY field, topic ORDER BY count(*) DESC, word)::INT AS rank
        FROM {word_occurrences(table)} GROUP BY field, topic, word QUALIFY rank <= 100)"""


TITLE_WORDS = f"(SELECT *, unnest(list_distinct({words('title')})) AS word FROM news)"
CONTENT_WORDS = f"(SELECT * FROM {TITLE_WORDS} ANTI JOIN stop_words USING (word))"

_TITLE = finite_or_null("sentiment_title")
_HEADLINE = finite_or_null("sentiment_headline")
POOLED_SUM = f"(coalesce(sum({_TITLE}), 0) + coalesce(sum({_HEADLINE}), 0))"
POOLED_COUNT = f"(count({_TITLE}) + count({_HEADLINE}))"
POOLED_MEAN = f"({POOLED_SUM} / nullif({POOLED_COUNT}, 0))"

IN_STUDY_PERIOD = (
    "(publish_date::DATE > '2015-11-09' AND publish_date::DATE < '2016-07-08')"
)

NEWS_BY_PLATFORM = """(SELECT *, unnest(['Facebook', 'GooglePlus', 'LinkedIn']) AS platform,
    unnest([facebook, google_plus, linkedin]) AS popularity FROM news)"""

PACKED_FEEDBACK = f"(SELECT id_link, platform, topic, [{', '.join(SLICE_COLUMNS)}] AS slices FROM feedback)"
SLICE_LEVELS = f"""(SELECT id_link, platform, topic, slices[144] AS last_level, unnest(slices) AS level,
    generate_subscripts(slices, 1)::INT AS slice_no FROM {PACKED_FEEDBACK})"""
SERIES_LEVELS = f"""(SELECT id_link, platform, slice_no, max(level) AS level,
    max(last_level) AS last_level FROM {SLICE_LEVELS} GROUP BY ALL)"""

CURRENT_VERSIONS = """(SELECT * FROM news_feed
    QUALIFY row_number() OVER (PARTITION BY id_link ORDER BY revised_at DESC, delivery_id DESC) = 1)"""
REVISED_NEWS = f"""(SELECT * FROM news ANTI JOIN news_feed USING (id_link)
    UNION ALL SELECT * EXCLUDE (delivery_id, revised_at, received_at, retracted)
    FROM {CURRENT_VERSIONS} WHERE NOT retracted)"""


def _mark_word_boundaries(text: str) -> str:
    """Insert markers at possible word boundaries, since DuckDB regexes do not support lookarounds."""
    marked = rf"regexp_replace({text}, '([^\pL\pM\p{{Nd}}_])', chr(57345) || '\1' || chr(57344), 'g')"
    return f"(chr(57344) || {marked} || chr(57345))"


def _remove_stop_words(text: str) -> str:
    pattern = f"""(SELECT string_agg(regexp_escape({_mark_word_boundaries('word')}), '|' ORDER BY -length(word))
        FROM (FROM stop_words UNION SELECT unnest({list(EXTRA_STOP_WORDS)})))"""
    stripped = f"regexp_replace({_mark_word_boundaries(text)}, {pattern}, '', 'g')"
    return f"translate({stripped}, chr(57344) || chr(57345), '')"


def normalization_steps(text: str) -> dict[str, str]:
    """Map each normalization step to the SQL expression for the text after that step."""
    steps = {"lowercase": (text := f"lower({text})")}
    for name, pattern, replacement in (
        ("remove_handles", r"@[\pL\p{Nd}]*", ""),
        ("remove_urls", f"http[^{WHITESPACE_CHARS}]+", ""),
        ("remove_angle_spans", "(?s)<.+>", ""),
        ("remove_stopwords", None, ""),
        ("remove_punctuation", "[[:punct:]]", ""),
        ("remove_numbers", "[0-9]", ""),
        ("collapse_whitespace", f"[{WHITESPACE_CHARS}]+", " "),
    ):
        replaced = f"regexp_replace({text}, '{pattern}', '{replacement}', 'g')"
        steps[name] = text = replaced if pattern else _remove_stop_words(text)
    return steps


NORMALIZED_HEADLINE = normalization_steps("headline")["collapse_whitespace"]
TERM_COUNTS = f"""(SELECT id_link, topic, term, count(*) AS tf
    FROM (SELECT id_link, topic, unnest(string_split(normalized, ' ')) AS term
        FROM (SELECT *, {NORMALIZED_HEADLINE} AS normalized FROM news))
    WHERE length(term) >= 4 GROUP BY ALL)"""

_NUMBER_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"


def parse_integer(text: str) -> str:
    as_decimal = f"try_cast({text} AS DECIMAL(38, 18))"
    return f"""(CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN try_cast({text} AS BIGINT)
        WHEN regexp_full_match({text}, {_NUMBER_PATTERN}) AND {as_decimal} = floor({as_decimal})
        THEN try_cast({as_decimal} AS BIGINT) END)"""


def _parse_decimal(text: str) -> str:
    value = finite_or_null(f"try_cast({text} AS DOUBLE)")
    return f"(CASE WHEN regexp_full_match({text}, {_NUMBER_PATTERN}) THEN {value} END)"


# All archived news records, with their raw string `fields` and the parsed, typed columns.
NEWS_RECORDS = rf"""(SELECT file_path, fields, {parse_integer('fields[1]')} AS id_link,
        fields[2] AS title, fields[3] AS headline, fields[4] AS source, fields[5] AS topic,
        CASE WHEN length(fields[6]) = 19 THEN try_strptime(fields[6], '%Y-%m-%d %H:%M:%S') END
            AS publish_date,
        {_parse_decimal('fields[7]')} AS sentiment_title,
        {_parse_decimal('fields[8]')} AS sentiment_headline,
        {parse_integer('fields[9]')} AS facebook, {parse_integer('fields[10]')} AS google_plus,
        {parse_integer('fields[11]')} AS linkedin
    FROM (SELECT file_path,
            [nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '') FOR raw IN
                regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
        FROM news_csv))"""
ACCEPTED_NEWS = f"""(SELECT * EXCLUDE (file_path, fields) FROM {NEWS_RECORDS}
    WHERE len(fields) = 11 AND id_link IS NOT NULL)"""

_FILE_NAME_PATTERN = r"'(?:^|/)(Facebook|GooglePlus|LinkedIn)_([A-Za-z]+)\.csv$'"

# All archived feedback lines, with their file metadata, raw `cells` and parsed values.
FEEDBACK_LINES = f"""(SELECT file_path, line_id, cells,
        nullif(regexp_extract(file_path, {_FILE_NAME_PATTERN}, 1), '') AS platform,
        lower(regexp_extract(file_path, {_FILE_NAME_PATTERN}, 2)) AS topic,
        line_id = min(line_id) OVER (PARTITION BY file_path) AS is_header,
        arg_min(len(cells), line_id) OVER (PARTITION BY file_path) AS width,
        {parse_integer('cells[1]')} AS id_link, [{parse_integer('cell')} FOR cell IN cells[2:]] AS slices
    FROM (SELECT *, string_split(line_text, ',') AS cells FROM feedback_csv))"""
ACCEPTED_FEEDBACK = f"""(SELECT * FROM {FEEDBACK_LINES}
    WHERE platform IS NOT NULL AND NOT is_header AND len(cells) = width AND id_link IS NOT NULL)"""


def mean_level(first: object, last: object) -> str:
    """Build SQL for the mean of ``slices`` from ``first`` to ``last`` (1-based, inclusive), treating -1 as 0."""
    subarray = f"slices[{first}:{last}]"
    size = f"({last} - ({first}) + 1)"
    total = f"list_sum([if(level = -1, 0, level) FOR level IN {subarray}])"
    return f"(CASE WHEN list_count({subarray}) = {size} THEN {total} / {size} END)"
