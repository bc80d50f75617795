"""Reference DuckDB SQL for the record change queries."""

from kinweave.queries.cleaning_sql import (
    IS_PLACEHOLDER,
    PERSON_COLUMNS_SQL,
    cleaned_rows_sql,
)
from kinweave.queries.comparison_sql import BLOCKED_PAIRS
from kinweave.queries.pair_rules_sql import (
    FEATURE_COLUMNS,
    SCORE,
    WITH_REGISTRY,
    block_entries_sql,
    build_comparison_ctes,
)

_CLEANED_CHANGES = cleaned_rows_sql("(SELECT DISTINCT * FROM record_changes)")

_LATEST_CHANGES = f"""
    SELECT * FROM ({_CLEANED_CHANGES}) WHERE id IS NOT NULL AND change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1"""

RECORDS_WITH_LAST_CHANGE = f"""
    WITH winners AS ({_LATEST_CHANGES})
    SELECT {PERSON_COLUMNS_SQL}, change_id AS last_change_id FROM winners WHERE change_kind = 'upsert' AND NOT {IS_PLACEHOLDER}
    UNION ALL SELECT {PERSON_COLUMNS_SQL}, NULL FROM registry ANTI JOIN winners USING (id)"""

UPDATED_RECORDS = f"SELECT {PERSON_COLUMNS_SQL} FROM ({RECORDS_WITH_LAST_CHANGE})"

_RECORDS_WITH_UPDATED_RANGE = f"""
    SELECT '' AS tenant, * FROM ({UPDATED_RECORDS}) WHERE id BETWEEN '2' AND '25'
    UNION ALL SELECT '', {PERSON_COLUMNS_SQL} FROM registry WHERE id NOT BETWEEN '2' AND '25'"""

SIZED_ENTRIES_AFTER_RANGE_UPDATE = f"""{build_comparison_ctes(_RECORDS_WITH_UPDATED_RANGE)}
    SELECT id, block_key, sort_key, count(*) OVER (PARTITION BY block_key) AS block_size FROM entries"""

_WITH_UPDATED_RECORDS = build_comparison_ctes(
    f"SELECT '' AS tenant, * FROM ({UPDATED_RECORDS})"
)

PAIR_DIFFERENCES = f"""
    SELECT from_id, to_id,
           CASE WHEN o.from_id IS NULL THEN 'added' WHEN n.from_id IS NULL THEN 'removed'
                ELSE 'changed' END AS difference,
           o.similarity_score AS old_score, n.similarity_score AS new_score
    FROM ({BLOCKED_PAIRS}) o
    FULL JOIN ({_WITH_UPDATED_RECORDS} SELECT * EXCLUDE (tenant) FROM blocked) n USING (from_id, to_id)
    WHERE o IS DISTINCT FROM n"""

_UNNEST_PAIR_IDS = "unnest(list_distinct([from_id, to_id]))"

ERASED_ROW_COUNTS = f"""{WITH_REGISTRY},
    mentions AS (
        SELECT id, 'record' AS kind FROM registry
        UNION ALL SELECT {_UNNEST_PAIR_IDS}, 'label' FROM registry_labels
        UNION ALL SELECT id, 'entry' FROM entries
        UNION ALL SELECT {_UNNEST_PAIR_IDS}, 'pair' FROM blocked)
    SELECT id, count(*) FILTER (kind = 'record') AS records_removed, count(*) FILTER (kind = 'label') AS labels_removed,
           count(*) FILTER (kind = 'entry') AS block_entries_removed, count(*) FILTER (kind = 'pair') AS pairs_removed
    FROM (SELECT id FROM ({_LATEST_CHANGES}) WHERE change_kind = 'delete') LEFT JOIN mentions USING (id) GROUP BY id"""

EXPORTED_ROW_COUNTS = f"""{_WITH_UPDATED_RECORDS},
    mentions AS (
        SELECT id, 'record' AS kind, dob, address FROM ({UPDATED_RECORDS})
        UNION ALL SELECT {_UNNEST_PAIR_IDS}, 'label', NULL, NULL FROM registry_labels WHERE relationship = 'mother'
        UNION ALL SELECT {_UNNEST_PAIR_IDS}, 'pair', NULL, NULL FROM blocked)
    SELECT id, count(*) FILTER (kind = 'record') AS record_rows, count(*) FILTER (kind = 'label') AS label_rows,
           count(*) FILTER (kind = 'pair') AS pair_rows, max(dob) AS dob, max(address) AS address
    FROM mentions GROUP BY id"""

RESIZED_BLOCKS = f"""
    SELECT block_key, coalesce(o.block_size, 0) AS old_size, coalesce(n.block_size, 0) AS new_size,
           old_size BETWEEN 4 AND 500 AS was_eligible, new_size BETWEEN 4 AND 500 AS is_eligible
    FROM ({WITH_REGISTRY} FROM sizes) o FULL JOIN ({_WITH_UPDATED_RECORDS} FROM sizes) n USING (block_key)
    WHERE old_size <> new_size"""

ARRIVALS = f"""
    SELECT change_id, make_timestamp(epoch_us(changed_at)) AS changed_at, {PERSON_COLUMNS_SQL} FROM ({_CLEANED_CHANGES})
    WHERE change_kind = 'upsert' AND id IS NOT NULL AND NOT {IS_PLACEHOLDER}"""

ARRIVAL_PAIRS = f"""{WITH_REGISTRY},
    arrivals AS ({ARRIVALS}),
    links AS (
        SELECT DISTINCT change_id, arrival.id AS from_id, ranked.id AS to_id
        FROM ({block_entries_sql("arrivals")}) arrival JOIN ranked USING (block_key) WHERE from_id <> to_id)
    SELECT links.*, {SCORE} AS similarity_score, {FEATURE_COLUMNS}
    FROM links JOIN arrivals a USING (change_id) JOIN registry b ON b.id = to_id
    WHERE similarity_score >= 2"""

DAILY_QUALITY = f"""
    SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day, count(*) AS change_count,
           count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400e6) AS late_count,
           count(*) FILTER (change_kind = 'delete') AS deletes,
           count(*) FILTER (upsert) AS upserts,
           count(*) FILTER (upsert AND {IS_PLACEHOLDER}) AS placeholders,
           count(*) FILTER (upsert AND id IS NULL) AS no_id,
           count(*) FILTER (upsert AND last_name IS NULL) AS no_last_name,
           count(*) FILTER (upsert AND dob IS NULL) AS no_dob,
           count(*) FILTER (upsert AND address IS NULL) AS no_address
    FROM (SELECT *, change_kind = 'upsert' AS upsert FROM ({_CLEANED_CHANGES})) GROUP BY change_day"""
