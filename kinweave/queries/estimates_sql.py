"""DuckDB reference SQL for the exact values that the approximate queries estimate."""

from kinweave.functions.comparison import CONTINUOUS_FEATURES
from kinweave.queries.cleaning_sql import NORMALIZED_RECORDS
from kinweave.queries.pair_rules_sql import (
    SCORE,
    WITH_REGISTRY,
    levenshtein,
    sound_code,
)

BLOCK_COUNTS = f"""{WITH_REGISTRY}
    SELECT block_key[1] AS key_kind, count(*) AS entries, count(DISTINCT block_key) AS blocks FROM entries GROUP BY 1"""

VALUE_COUNTS = f"""
    SELECT column_name, cell, count(*) AS row_count
    FROM (UNPIVOT (SELECT last_name, ssn, phone, zip, address FROM ({NORMALIZED_RECORDS}))
          ON COLUMNS(*) INTO NAME column_name VALUE cell)
    GROUP BY ALL"""

NON_MISSING_FEATURE_VALUES = f"""{WITH_REGISTRY}
    SELECT feature, list(amount ORDER BY amount) AS amounts
    FROM (SELECT unnest({list(CONTINUOUS_FEATURES)}) AS feature, unnest([{", ".join(CONTINUOUS_FEATURES)}]) AS amount
          FROM blocked)
    WHERE amount NOT IN (100, if(feature = 'age_diff', 10, -1)) GROUP BY feature"""

SCORE_COUNTS = f"""
    SELECT {SCORE}::INT AS score, count(*) AS pairs FROM registry a JOIN registry b ON a.id < b.id GROUP BY 1"""

SIMILAR_SURNAMES = f"""
    WITH names AS (
        SELECT DISTINCT last_name AS name, {sound_code("last_name")} AS code FROM registry WHERE last_name <> ''),
    measured AS (
        SELECT a.name AS name_a, b.name AS name_b, {levenshtein("a.name", "b.name")} AS edits,
               greatest(length(a.name), length(b.name)) AS longer
        FROM names a JOIN names b ON a.name < b.name
        WHERE (a.name[:6] <> b.name[:6] OR a.code <> b.code) AND 5 * abs(length(a.name) - length(b.name)) <= longer)
    SELECT name_a, name_b, edits / longer AS edit_dist FROM measured WHERE 5 * edits <= longer"""
