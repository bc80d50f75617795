"""Reference DuckDB SQL for the blocking queries."""

from kinweave.queries.pair_rules_sql import (
    UNNEST_RELATIONSHIPS,
    REGISTRY_RECORDS,
    WITH_REGISTRY,
    WITH_TENANTS,
    sound_code,
    build_comparison_ctes,
)

SURNAME_SOUND_CODES = f"""
    SELECT last_name, {sound_code("last_name")} AS sound_code, count(*) AS record_count
    FROM registry WHERE last_name IS NOT NULL GROUP BY last_name"""

BLOCK_ENTRIES = f"{WITH_REGISTRY} SELECT id, block_key, sort_key FROM entries"

BLOCK_ENTRIES_OF_ID_RANGE = f"{BLOCK_ENTRIES} WHERE id BETWEEN '2' AND '5'"

BLOCK_SIZES = f"""{WITH_REGISTRY}
    SELECT block_key, block_size,
           CASE WHEN block_size <= 3 THEN 'too_small' WHEN block_size <= 500 THEN 'eligible'
                ELSE 'too_large' END AS status
    FROM sizes"""

BLOCK_STATS = f"""{WITH_REGISTRY}
    SELECT key_kind, coalesce(sum(block_size), 0)::BIGINT AS entries, count(block_key) AS blocks,
           count(*) FILTER (block_size <= 3) AS too_small,
           count(*) FILTER (block_size BETWEEN 4 AND 500) AS eligible,
           count(*) FILTER (block_size > 500) AS too_large,
           coalesce(sum(block_size) FILTER (block_size BETWEEN 4 AND 500), 0)::BIGINT AS eligible_entries,
           coalesce(max(block_size), 0) AS largest_block
    FROM unnest(['N', 'A', 'D', 'all']) AS k(key_kind) LEFT JOIN sizes ON key_kind IN (block_key[1], 'all')
    GROUP BY key_kind"""

WINDOW_PAIRS = f"{WITH_REGISTRY} SELECT * EXCLUDE (tenant) FROM window_pairs"

# Each rank is paired with all subsequent ranks up to the end of the last window that contains it.
PAIR_BUDGET = f"""{WITH_REGISTRY},
    choices AS (
        FROM unnest([100, 500, 2000, 10000]) AS m(max_block_size),
             (VALUES (20, 10), (100, 50), (200, 50)) AS w(window_size, overlap)),
    histogram AS (SELECT block_size, count(*) AS blocks FROM sizes GROUP BY ALL),
    partners AS (
        SELECT max_block_size, window_size, overlap, block_size, blocks, rank,
               max(least(start + window_size - 1, block_size)) - rank AS later_ranks
        FROM choices JOIN histogram ON block_size BETWEEN 4 AND max_block_size,
             generate_series(1, block_size, window_size - overlap) AS s(start),
             generate_series(start, least(start + window_size - 1, block_size)) AS r(rank)
        GROUP BY 1, 2, 3, 4, 5, 6)
    SELECT max_block_size, window_size, overlap,
           coalesce(sum(blocks) FILTER (rank = 1), 0)::BIGINT AS eligible_blocks,
           coalesce(sum(blocks), 0)::BIGINT AS eligible_entries,
           coalesce(sum(blocks * later_ranks), 0)::BIGINT AS pair_count
    FROM choices LEFT JOIN partners USING (max_block_size, window_size, overlap) GROUP BY ALL"""

UNCOVERED_RECORDS = f"""{WITH_REGISTRY}
    SELECT id, max(block_size) FILTER (block_key[1] = 'N') AS name_block_size,
           max(block_size) FILTER (block_key[1] = 'A') AS address_block_size,
           max(block_size) FILTER (block_key[1] = 'D') AS demographic_block_size
    FROM entries JOIN sizes USING (block_key)
    WHERE id NOT IN (SELECT unnest([from_id, to_id]) FROM window_pairs) GROUP BY id"""

KEY_KIND_OVERLAP = f"""{WITH_REGISTRY},
    kinds AS (
        SELECT least(from_id, to_id) AS from_id, greatest(from_id, to_id) AS to_id,
               string_agg(block_key[1], '' ORDER BY block_key) AS key_kinds
        FROM window_pairs GROUP BY 1, 2),
    related AS (
        SELECT DISTINCT least(from_id, to_id) AS from_id, greatest(from_id, to_id) AS to_id, 1 AS hit FROM known)
    SELECT key_kinds, count(*) AS pair_count, count(directions) AS kept_pairs, count(hit) AS related_pairs
    FROM kinds LEFT JOIN undirected USING (from_id, to_id) LEFT JOIN related USING (from_id, to_id)
    GROUP BY key_kinds"""

UNCAPPED_BLOCK_YIELDS = f"""{build_comparison_ctes(REGISTRY_RECORDS, max_block_size="block_size")}
    SELECT block_key, block_size, count(*) AS pair_count, count(similarity_score) AS kept_pairs,
           coalesce(sum(similarity_score), 0)::BIGINT AS score_sum
    FROM window_pairs JOIN sizes USING (block_key) LEFT JOIN blocked USING (from_id, to_id)
    GROUP BY block_key, block_size"""

BLOCKING_RECALL = f"""{WITH_REGISTRY},
    pairs AS (
        SELECT DISTINCT relationship, least(from_id, to_id) AS x, greatest(from_id, to_id) AS y
        FROM known WHERE from_id <> to_id),
    shared AS (
        SELECT x, y, bool_or(block_size BETWEEN 4 AND 500) AS eligible
        FROM pairs JOIN entries a ON a.id = x JOIN entries b ON b.id = y AND b.block_key = a.block_key
        JOIN sizes ON sizes.block_key = a.block_key GROUP BY x, y),
    windowed AS (SELECT DISTINCT least(from_id, to_id) AS x, greatest(from_id, to_id) AS y, 1 AS hit FROM window_pairs)
    SELECT relationship, count(x) AS known_pairs, count(eligible) AS sharing_key,
           count(*) FILTER (eligible) AS sharing_eligible, count(hit) AS sharing_window,
           count(directions) AS kept_pairs, kept_pairs / nullif(known_pairs, 0) AS pair_recall
    FROM {UNNEST_RELATIONSHIPS} LEFT JOIN pairs USING (relationship) LEFT JOIN shared USING (x, y)
    LEFT JOIN windowed USING (x, y) LEFT JOIN undirected ON from_id = x AND to_id = y
    GROUP BY relationship"""

EXTRA_KEY_GAIN = f"""{WITH_REGISTRY},
    members AS (
        SELECT *, row_number() OVER block AS rank, count(*) OVER block AS block_size
        FROM (SELECT id, unnest(['phone', 'ssn', 'zip']) AS column_name, unnest([phone, ssn, zip]) AS cell
              FROM registry)
        WHERE cell <> '' WINDOW block AS (PARTITION BY column_name, cell) QUALIFY block_size BETWEEN 4 AND 500),
    together AS (
        SELECT column_name, cell, [a.id, b.id] AS pair, abs((a.rank - 1) // 50 - (b.rank - 1) // 50) <= 1 AS in_window
        FROM members a JOIN members b USING (column_name, cell) WHERE a.id < b.id),
    related AS (SELECT list_sort([from_id, to_id]) FROM known),
    missed AS (FROM related EXCEPT SELECT list_sort([from_id, to_id]) FROM window_pairs)
    SELECT column_name, count(DISTINCT cell) AS eligible_blocks, count(*) FILTER (in_window) AS pair_count,
           count(*) FILTER (pair IN (FROM related)) AS shared_relatives,
           count(*) FILTER (pair IN (FROM missed)) AS new_relatives
    FROM unnest(['phone', 'ssn', 'zip']) AS c(column_name) LEFT JOIN together USING (column_name)
    GROUP BY column_name"""

BLOCKING_LOSS = f"""{WITH_TENANTS}
    SELECT score::INT AS score, count(e.from_id) AS all_pairs, count(directions) AS found_pairs,
           found_pairs / nullif(all_pairs, 0) AS found_share
    FROM range(6) AS s(score) LEFT JOIN exhaustive e ON e.similarity_score = score
    LEFT JOIN undirected USING (tenant, from_id, to_id) GROUP BY s.score"""
