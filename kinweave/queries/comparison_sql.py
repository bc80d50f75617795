"""DuckDB reference SQL for the expected results of the comparison queries."""

from kinweave.queries.cleaning_sql import LOADED_RECORDS, NORMALIZED_EXTRACTS
from kinweave.queries.pair_rules_sql import (
    FEATURE_COLUMNS,
    JOIN_BOTH_RECORDS,
    KNOWN_LABELS,
    SCORE_COMPONENTS,
    SCORE,
    WITH_REGISTRY,
    WITH_TENANTS,
    block_entries_sql,
    edit_distance,
    build_comparison_ctes,
)

POSITIVE_PAIRS = f"SELECT relationship, from_id, to_id, {FEATURE_COLUMNS} FROM ({KNOWN_LABELS}) {JOIN_BOTH_RECORDS}"

SCORE_BREAKDOWN = f"""
    SELECT from_id, to_id, {", ".join(f"{expr} AS {name}" for name, expr in SCORE_COMPONENTS.items())},
           {SCORE} AS similarity_score
    FROM (SELECT DISTINCT from_id, to_id FROM registry_labels) {JOIN_BOTH_RECORDS}"""

BLOCKED_PAIRS = f"{WITH_REGISTRY} SELECT * EXCLUDE (tenant) FROM blocked"

BLOCKED_PAIRS_OF_KEY_RANGE = f"""{BLOCKED_PAIRS}
    SEMI JOIN (FROM window_pairs WHERE block_key BETWEEN 'A_5' AND 'N_H') USING (from_id, to_id)"""

EXHAUSTIVE_PAIRS = f"{WITH_TENANTS} SELECT * FROM exhaustive"

CANONICAL_PAIRS = f"""{WITH_REGISTRY}
    SELECT from_id, to_id, directions, similarity_score, {FEATURE_COLUMNS} FROM undirected {JOIN_BOTH_RECORDS}"""

LOADED_RECORD_PAIRS = f"""{build_comparison_ctes(f"SELECT '' AS tenant, * FROM ({LOADED_RECORDS})")}
    SELECT * EXCLUDE (tenant) FROM by_size"""

TENANT_SUMMARY = f"""{WITH_TENANTS}
    SELECT tenant, record_count, if(record_count <= 10000, 'exhaustive', 'blocked') AS strategy,
           count(from_id) AS pair_count, coalesce(sum(similarity_score), 0)::BIGINT AS score_sum
    FROM (SELECT tenant, count(*) AS record_count FROM records GROUP BY tenant) LEFT JOIN by_size USING (tenant)
    GROUP BY tenant, record_count"""

PAIRS_BY_FIRST_BATCH = f"""{WITH_REGISTRY}
    SELECT from_id, to_id, similarity_score, min(block_key[1]) AS first_batch
    FROM blocked JOIN window_pairs USING (from_id, to_id) GROUP BY ALL"""

PAIR_PAGES = f"""{WITH_REGISTRY}
    SELECT from_id, to_id, earlier // 50000 AS page_no, (earlier % 50000 + 1)::INT AS row_no, similarity_score
    FROM (SELECT *, row_number() OVER (ORDER BY from_id, to_id) - 1 AS earlier FROM blocked)"""

REGISTRY_LINKS = f"""{WITH_REGISTRY},
    incoming AS ({NORMALIZED_EXTRACTS}),
    links AS (
        SELECT file_id, line_no, ranked.id AS registry_id, count(*)::INT AS shared_blocks
        FROM ({block_entries_sql("incoming")}) JOIN ranked USING (block_key) GROUP BY ALL)
    SELECT links.*, {SCORE} AS similarity_score
    FROM links JOIN incoming a USING (file_id, line_no) JOIN registry b ON b.id = registry_id
    WHERE similarity_score >= 2"""

TOP_CANDIDATES = f"""{WITH_REGISTRY},
    candidates AS (
        SELECT from_id AS id, to_id AS candidate_id, similarity_score FROM blocked
        UNION SELECT to_id, from_id, similarity_score FROM blocked)
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY similarity_score DESC, candidate_id)::INT AS candidate_rank,
           candidate_id, similarity_score, count(*) OVER (PARTITION BY id) AS candidate_count
    FROM candidates QUALIFY candidate_rank <= 5"""

MOST_SIMILAR_RECORDS = f"""
    WITH scored AS (
        SELECT a.id AS search_id, b.id AS registry_id, {SCORE} AS similarity_score,
               {edit_distance("address")} AS edit_dist_mail_address
        FROM search_records a, registry b)
    SELECT search_id,
           row_number() OVER (
               PARTITION BY search_id
               ORDER BY similarity_score DESC, coalesce(nullif(edit_dist_mail_address, -1), 100), registry_id
           )::INT AS match_rank,
           registry_id, similarity_score, edit_dist_mail_address
    FROM scored QUALIFY match_rank <= 10"""


def _table_sizes_sql(run_no: int, role: str, records_sql: str) -> str:
    """Return SQL that counts the rows in a dataset's record and pair tables and, if blocking applies, both block tables."""
    return f"""
        SELECT {run_no} AS run_no, '{role}' AS schema_role, * FROM (
            {build_comparison_ctes(f"SELECT '' AS tenant, * FROM ({records_sql})")}
            SELECT 'records' AS table_name, count(*) AS row_count, NULL::BIGINT AS score_sum FROM records
            UNION ALL SELECT 'processed_records', count(*), coalesce(sum(similarity_score), 0)::BIGINT FROM by_size
            UNION ALL
            SELECT unnest(['record_blocks', 'block_sizes']), unnest([count(*), count(DISTINCT block_key)]), NULL
            FROM entries HAVING (SELECT count(*) FROM records) > 10000)"""


SCHEMA_TABLE_SIZES = f"""
    {_table_sizes_sql(1, "training", LOADED_RECORDS.replace("raw_records", "train_records"))}
    UNION ALL {_table_sizes_sql(2, "training", "FROM search_records")}
    UNION ALL SELECT unnest([1, 2]), * EXCLUDE (run_no) FROM ({_table_sizes_sql(1, "scoring", LOADED_RECORDS)})
    UNION ALL SELECT unnest([1, 2]), 'training', 'labels', count(*), NULL FROM train_labels"""
