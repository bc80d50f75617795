"""DuckDB reference SQL for the expected results of the cleaning queries."""

import string

from kinweave.functions.literals import to_sql_list
from kinweave.functions.text import NULL_TOKENS
from kinweave.schemas import PERSON_COLUMNS, RELATIONSHIPS

PERSON_COLUMNS_SQL = ", ".join(PERSON_COLUMNS)
IS_KNOWN_RELATIONSHIP = f"relationship IN ({to_sql_list(RELATIONSHIPS)})"
IS_PLACEHOLDER = "coalesce(last_name, '') IN ('BABY', 'INFANT', 'VOID', 'UNKNOWN')"

# DuckDB has no NFKD normalization. ASCII folding here covers accents, full-width forms and these ligatures and symbols.
_TRANSLITERATIONS = {
    "ß": "ss",
    "ﬀ": "ff",
    "ﬁ": "fi",
    "ﬂ": "fl",
    "ĳ": "ij",
    "½": "12",
    "№": "No",
    "º": "o",
}
_ASCII = string.ascii_letters + string.digits
_FULL_WIDTH = "".join(chr(ord(char) + ord("Ａ") - ord("A")) for char in _ASCII)


def _nullify_tokens(column: str) -> str:
    return f"(CASE WHEN {column} NOT IN ({to_sql_list(NULL_TOKENS)}) THEN {column} END)"


def _fold_to_ascii(column: str, allowed_chars: str) -> str:
    expr = f"translate({_nullify_tokens(column)}, '{_FULL_WIDTH}', '{_ASCII}')"
    for char, replacement in _TRANSLITERATIONS.items():
        expr = f"replace({expr}, '{char}', '{replacement}')"
    return (
        f"regexp_replace(upper(strip_accents({expr})), '[^{allowed_chars}]', '', 'g')"
    )


def _parse_date(column: str, pattern: str, date_format: str) -> str:
    parsed = f"try_strptime({column}, '{date_format}')::DATE"
    in_range = f"{parsed} BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') AND {in_range} THEN {parsed} END"


_WITHOUT_PREFIX = f"regexp_replace({_fold_to_ascii('last_name', 'A-Z')}, '^(MC|MAC|DE|VAN|VON|LA|LE|DI)', '')"
_CLEANED_COLUMN_EXPRS = {
    "id": _nullify_tokens("id"),
    "last_name": f"nullif(regexp_replace({_WITHOUT_PREFIX}, '(JR|SR|II|III|IV|V|JUNIOR|SENIOR)$', ''), '')",
    "middle_name": f"nullif(left({_fold_to_ascii('middle_name', 'A-Z')}, 1), '')",
    "sex": f"left(upper(replace({_nullify_tokens('sex')}, 'ß', 'ss')), 1)",
    "dob": _parse_date("dob", r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    **{
        name: f"nullif(regexp_replace({_nullify_tokens(name)}, '[^0-9]', '', 'g'), '')"
        for name in ("ssn", "phone", "zip")
    },
    **{
        name: f"nullif({_fold_to_ascii(name, 'A-Z0-9')}, '')"
        for name in ("city", "state", "address")
    },
}


def cleaned_rows_sql(source: str) -> str:
    """Return SQL that selects all rows of ``source`` with the person columns cleaned."""
    return f"SELECT * REPLACE ({', '.join(f'{expr} AS {name}' for name, expr in _CLEANED_COLUMN_EXPRS.items())}) FROM {source}"


def normalized_rows_sql(source: str) -> str:
    """Return SQL that cleans ``source`` and filters out rows with a placeholder surname."""
    return f"SELECT * FROM ({cleaned_rows_sql(source)}) WHERE NOT {IS_PLACEHOLDER}"


def loaded_rows_sql(source: str) -> str:
    """Return SQL that normalizes and deduplicates ``source``, dropping null ids and ids with conflicting rows."""
    return f"""
        SELECT * FROM (SELECT DISTINCT * FROM ({normalized_rows_sql(source)}) WHERE id IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY id) = 1"""


NORMALIZED_RECORDS = normalized_rows_sql("raw_records")

LOADED_RECORDS = loaded_rows_sql("raw_records")

SURNAME_VARIANTS = f"""
    WITH spellings AS (
        SELECT last_name, spelling, count(*) AS n
        FROM ({normalized_rows_sql("(SELECT *, last_name AS spelling FROM raw_records)")})
        WHERE last_name IS NOT NULL GROUP BY ALL)
    SELECT last_name, sum(n)::BIGINT AS row_count, count(*) AS spellings,
           first(spelling ORDER BY n DESC, spelling) AS top_spelling, max(n) AS top_rows
    FROM spellings GROUP BY last_name"""

PLACEHOLDER_COUNTS = f"""
    WITH names AS (SELECT {_CLEANED_COLUMN_EXPRS["last_name"]} AS cleaned, {_fold_to_ascii("last_name", "A-Z")} AS letters FROM raw_records)
    SELECT placeholder, count(cleaned) AS removed_rows, count(*) FILTER (letters <> cleaned) AS by_affix_rows
    FROM unnest(['BABY', 'INFANT', 'VOID', 'UNKNOWN']) AS p(placeholder) LEFT JOIN names ON cleaned = placeholder
    GROUP BY placeholder"""

ID_PROBLEMS = f"""
    SELECT id, count(*) AS row_count, count(DISTINCT row({PERSON_COLUMNS_SQL})) AS versions,
           CASE WHEN id IS NULL THEN 'missing' WHEN versions = 1 THEN 'repeated' ELSE 'conflicting' END AS problem
    FROM ({NORMALIZED_RECORDS}) GROUP BY id HAVING id IS NULL OR count(*) > 1"""

CLEANING_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name,
           count(*) FILTER (arrived IS NULL) AS null_count,
           count(arrived) - count(real_value) AS token_count,
           count(real_value) - count(cleaned) AS lost_count,
           count(*) FILTER (cleaned <> arrived) AS changed_count,
           count(*) FILTER (cleaned = arrived) AS unchanged_count,
           count(DISTINCT cleaned) AS distinct_count
    FROM (SELECT {name} AS arrived, {_nullify_tokens(name)} AS real_value, ({expr})::VARCHAR AS cleaned FROM raw_records)"""
    for name, expr in _CLEANED_COLUMN_EXPRS.items()
)

_DATE_FORMATS = (
    (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    (r"\d\d/\d\d/\d{4}", "%m/%d/%Y"),
    (r"\d{8}", "%Y%m%d"),
    (r"\d\d\.\d\d\.\d{4}", "%d.%m.%Y"),
    (r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d", "%Y-%m-%d %H:%M:%S"),
)
BIRTH_DATE_FORMATS = f"""
    WITH texts AS (SELECT dob AS dob_text, count(*) AS row_count FROM raw_records WHERE dob IS NOT NULL GROUP BY dob),
    tried AS (SELECT *, [{", ".join(_parse_date("dob_text", *format_spec) for format_spec in _DATE_FORMATS)}] AS dates FROM texts),
    parsed AS (SELECT *, list_any_value(dates) AS dob FROM tried)
    SELECT dob_text, row_count, CASE WHEN dob IS NOT NULL THEN list_position(dates, dob) END AS format_no, dob
    FROM parsed"""

LABEL_VERDICTS = f"""
    WITH known AS ({loaded_rows_sql("train_records")}),
    counted AS (
        SELECT {_nullify_tokens("from_id")} AS from_id, {_nullify_tokens("to_id")} AS to_id, {_nullify_tokens("relationship")} AS relationship,
               count(*) AS copies
        FROM train_labels GROUP BY 1, 2, 3)
    SELECT *,
           CASE WHEN from_id IS NULL OR to_id IS NULL OR relationship IS NULL THEN 'missing_field'
                WHEN NOT {IS_KNOWN_RELATIONSHIP} THEN 'unknown_relationship'
                WHEN from_id NOT IN (SELECT id FROM known) OR to_id NOT IN (SELECT id FROM known) THEN 'unknown_person'
                WHEN from_id = to_id THEN 'self_pair'
                ELSE 'ok' END AS verdict
    FROM counted"""

# Lines are parsed character by character: a delimiter separates fields only if an even number of quotes precedes it.
_PARSED_FILES_CTES = """
    texts AS (
        SELECT file_id, line_no, line_text AS line, field_delimiter
        FROM extract_lines JOIN extract_files USING (file_id)
        UNION ALL SELECT file_id, NULL, header_line, field_delimiter FROM extract_files),
    characters AS (
        SELECT file_id, line_no, place, symbol,
               symbol = field_delimiter
               AND count(*) FILTER (symbol = '"') OVER (PARTITION BY file_id, line_no ORDER BY place) % 2 = 0 AS splits
        FROM texts, unnest(string_split(field_delimiter || line, '')) WITH ORDINALITY AS c(symbol, place)),
    fields AS (
        SELECT file_id, line_no, field_no, string_agg(if(splits, '', symbol), '' ORDER BY place) AS field
        FROM (SELECT *, count(*) FILTER (splits) OVER (PARTITION BY file_id, line_no ORDER BY place) AS field_no
              FROM characters)
        GROUP BY ALL),
    split AS (
        SELECT file_id, line_no, bool_and(regexp_full_match(field, '[^"]*|"([^"]|"")*"')) AS well_quoted,
               list(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) ORDER BY field_no) AS cells
        FROM fields GROUP BY ALL),
    headers AS (
        SELECT file_id, [if(cell = 'ssn_formatted' AND 'ssn' NOT IN cells, 'ssn', cell) FOR cell IN cells] AS header
        FROM split WHERE line_no IS NULL AND well_quoted),
    files AS (
        SELECT file_id, header, string_split(source_columns, ',') AS wanted,
               coalesce(length(field_delimiter) = 1 AND field_delimiter <> '"' AND list_has_all(header, wanted), false)
               AS accepted
        FROM extract_files LEFT JOIN headers USING (file_id)),
    lines AS (
        SELECT *, CASE WHEN coalesce(line_text, '') = '' THEN 'blank'
                       WHEN NOT well_quoted OR len(cells) > len(header) THEN 'malformed'
                       WHEN len(cells) < len(header) THEN 'short'
                       ELSE 'full' END AS status
        FROM extract_lines JOIN files USING (file_id) LEFT JOIN split USING (file_id, line_no))"""

_SELECTED_FIELDS = ", ".join(
    f"CASE WHEN '{name}' IN wanted THEN {_nullify_tokens(f'cells[list_position(header, {name!r})]')} END AS {name}"
    for name in PERSON_COLUMNS
)
PARSED_EXTRACTS = f"""
    WITH {_PARSED_FILES_CTES}
    SELECT file_id, line_no, {_SELECTED_FIELDS} FROM lines WHERE accepted AND status IN ('short', 'full')"""

NORMALIZED_EXTRACTS = normalized_rows_sql(f"({PARSED_EXTRACTS})")

FILE_LINE_COUNTS = f"""
    WITH {_PARSED_FILES_CTES}
    SELECT file_id, files.accepted, count(line_no) AS line_count,
           CASE WHEN files.accepted THEN count(*) FILTER (status = 'blank') END AS blank_lines,
           CASE WHEN files.accepted THEN count(*) FILTER (status = 'malformed') END AS malformed_lines,
           CASE WHEN files.accepted THEN count(*) FILTER (status = 'short') END AS short_lines,
           CASE WHEN files.accepted THEN count(*) FILTER (status = 'full') END AS full_lines
    FROM files LEFT JOIN lines USING (file_id) GROUP BY file_id, files.accepted"""
