"""DuckDB SQL fragments that form a naive reference implementation of the blocking and comparison rules.

They enumerate every window and deduplicate with DISTINCT, so they share none of the library's optimizations. The two
records of a pair are always aliased ``a`` and ``b``.
"""

from kinweave.queries.cleaning_sql import IS_KNOWN_RELATIONSHIP


def sound_code(name: str) -> str:
    """Return SQL for the Soundex code of a string expression."""
    consonants = f"regexp_replace({name}[2:], '[^BFPVCGJKQSXZDTLMNR]', '0', 'g')"
    digits = f"translate({consonants}, 'BFPVCGJKQSXZDTLMNR', '111122222222334556')"
    for digit in "123456":
        digits = f"regexp_replace({digits}, '{digit}+', '{digit}', 'g')"
    return f"CASE WHEN {name} <> '' THEN left({name}[1] || replace({digits}, '0', '') || '000', 4) END"


def levenshtein(a: str, b: str) -> str:
    """Return SQL for the edit distance in code points. DuckDB counts bytes, so non-ASCII input is mapped to ASCII."""
    alphabet = (
        f"array_to_string(list_sort(list_distinct(string_split({a} || {b}, ''))), '')"
    )
    ascii_characters = "array_to_string([chr(code::INT) FOR code IN range(1, 128)], '')"
    ascii_args = ", ".join(
        f"translate({text}, {alphabet}, {ascii_characters})" for text in (a, b)
    )
    is_ascii = f"strlen({a} || {b}) = length({a} || {b})"
    return f"CASE WHEN {is_ascii} THEN levenshtein({a}, {b}) ELSE levenshtein({ascii_args}) END"


def edit_distance(column: str) -> str:
    """Return SQL for the normalized edit distance feature of a person column."""
    a, b = f"a.{column}", f"b.{column}"
    return f"""
        CASE WHEN {a} IS NULL AND {b} IS NULL THEN -1 WHEN {a} IS NULL OR {b} IS NULL THEN 100
             WHEN {a} || {b} = '' THEN 1 ELSE {levenshtein(a, b)} / greatest(length({a}), length({b})) END"""


def _sex(alias: str) -> str:
    return f"CASE {alias}.sex WHEN 'M' THEN 0 WHEN 'F' THEN 1 ELSE -1 END"


def _age_category(alias: str) -> str:
    return f"""
        CASE WHEN {alias}.dob > DATE '2006-01-01' THEN 0 WHEN {alias}.dob > DATE '1973-01-01' THEN 1
             WHEN {alias}.dob IS NOT NULL THEN 2 ELSE -1 END"""


SCORE_COMPONENTS = {
    "last_name_point": f"({edit_distance('last_name')} <= 0.5)::INT",
    "middle_name_point": f"({edit_distance('middle_name')} <= 0.5)::INT",
    "age_point": "coalesce(abs(a.dob - b.dob) <= 20088, false)::INT",
    "state_point": "coalesce(a.state = b.state, false)::INT",
    "city_point": "coalesce(a.city = b.city, false)::INT",
}
SCORE = f"({' + '.join(SCORE_COMPONENTS.values())})::DOUBLE"

FEATURE_COLUMNS = f"""
    {edit_distance("last_name")} AS edit_dist_ln,
    {edit_distance("phone")} AS edit_dist_phone_num,
    {edit_distance("middle_name")} AS edit_dist_mn,
    {edit_distance("zip")} AS edit_dist_zip,
    {edit_distance("city")} AS edit_dist_city,
    CASE list_count([a.dob, b.dob]) WHEN 0 THEN 10 WHEN 1 THEN 100
         ELSE least(1, greatest(-1, (a.dob - b.dob) / 36525)) END AS age_diff,
    coalesce((a.sex <> b.sex)::INT, -1) AS sex_diff,
    coalesce((a.ssn = b.ssn)::INT, -1) AS ssn_match,
    coalesce((a.state = b.state)::INT, -1) AS state_match,
    {edit_distance("address")} AS edit_dist_mail_address,
    {_sex("a")} AS record1_sex,
    {_sex("b")} AS record2_sex,
    {_age_category("a")} AS record1_agecategory,
    {_age_category("b")} AS record2_agecategory"""


def block_entries_sql(source: str) -> str:
    """Return SQL that explodes each record in ``source`` into one row per block key, with its sort key."""
    with_soundex = (
        f"(SELECT *, coalesce({sound_code('last_name')}, 'NULL') AS code FROM {source})"
    )
    return f"""
        SELECT * FROM (
            SELECT *,
                   unnest(['N_' || code || '_' || coalesce(last_name[:6], 'NULL'),
                           'A_' || coalesce(zip[:3], 'NA') || '_' || coalesce(address[:6], 'NA'),
                           'D_' || year(dob) || '_' || coalesce(sex, 'NA') || '_' || code]) AS block_key,
                   unnest([concat(last_name, '|', address),
                           concat(address, '|', last_name),
                           concat(year(dob), '|', sex, '|', last_name)]) AS sort_key
            FROM {with_soundex})
        WHERE block_key IS NOT NULL"""


def build_comparison_ctes(records_sql: str, max_block_size: str = "500") -> str:
    """Build a WITH clause with one CTE per comparison step. ``records_sql`` must return a ``tenant`` column."""
    return f"""
    WITH records AS ({records_sql}),
    entries AS (SELECT tenant, id, block_key, sort_key FROM ({block_entries_sql("records")})),
    sizes AS (SELECT tenant, block_key, count(*) AS block_size FROM entries GROUP BY ALL),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY tenant, block_key ORDER BY sort_key, id)::INT AS rank
        FROM entries JOIN sizes USING (tenant, block_key) WHERE block_size BETWEEN 4 AND {max_block_size}),
    windows AS (
        SELECT * FROM (SELECT *, unnest(generate_series(1, block_size, 50)) AS start FROM ranked)
        WHERE rank BETWEEN start AND start + 99),
    window_pairs AS (
        SELECT DISTINCT tenant, block_key, a.id AS from_id, b.id AS to_id, a.rank AS from_rank, b.rank AS to_rank
        FROM windows a JOIN windows b USING (tenant, block_key, start) WHERE a.rank < b.rank),
    compared AS (
        SELECT p.*, {SCORE} AS similarity_score, {FEATURE_COLUMNS}
        FROM (SELECT DISTINCT tenant, from_id, to_id FROM window_pairs) p
        JOIN records a ON a.tenant = p.tenant AND a.id = from_id
        JOIN records b ON b.tenant = p.tenant AND b.id = to_id),
    blocked AS (SELECT * FROM compared WHERE similarity_score >= 2),
    undirected AS (
        SELECT tenant, least(from_id, to_id) AS from_id, greatest(from_id, to_id) AS to_id, similarity_score,
               count(*)::INT AS directions
        FROM blocked GROUP BY 1, 2, 3, 4),
    small AS (SELECT * FROM records QUALIFY count(*) OVER (PARTITION BY tenant) <= 10000),
    exhaustive AS (
        SELECT a.tenant, a.id AS from_id, b.id AS to_id, {SCORE} AS similarity_score, {FEATURE_COLUMNS}
        FROM small a JOIN small b ON a.tenant = b.tenant AND a.id < b.id),
    by_size AS (FROM exhaustive UNION ALL FROM blocked ANTI JOIN small USING (tenant))"""


KNOWN_LABELS = f"""
    SELECT DISTINCT from_id, to_id, relationship FROM registry_labels
    WHERE {IS_KNOWN_RELATIONSHIP} AND from_id IN (SELECT id FROM registry) AND to_id IN (SELECT id FROM registry)"""
JOIN_BOTH_RECORDS = "JOIN registry a ON a.id = from_id JOIN registry b ON b.id = to_id"
UNNEST_RELATIONSHIPS = (
    "unnest(['father', 'mother', 'partner', 'sibling', 'twins']) AS r(relationship)"
)

REGISTRY_RECORDS = "SELECT '' AS tenant, * FROM registry"
WITH_REGISTRY = f"{build_comparison_ctes(REGISTRY_RECORDS)}, known AS ({KNOWN_LABELS})"
WITH_TENANTS = build_comparison_ctes("SELECT * FROM tenant_records")
