"""DuckDB reference SQL for the expected results of the training set and baseline queries."""

from kinweave.functions.patterns import LEVEL_BOUNDS
from kinweave.queries.cleaning_sql import loaded_rows_sql
from kinweave.queries.pair_rules_sql import (
    UNNEST_RELATIONSHIPS,
    FEATURE_COLUMNS,
    JOIN_BOTH_RECORDS,
    SCORE,
    WITH_REGISTRY,
    build_comparison_ctes,
)
from kinweave.schemas import FEATURES

_MEASURES = ["similarity_score", *FEATURES]
_UNNEST_MEASURES = f"unnest({_MEASURES}) AS m(measure)"

_WITH_EXAMPLES = f"""{WITH_REGISTRY},
    examples AS (
        SELECT relationship, from_id, to_id, {SCORE} AS similarity_score, {FEATURE_COLUMNS}, 1 AS label
        FROM known {JOIN_BOTH_RECORDS}
        UNION ALL
        SELECT * EXCLUDE (tenant), 0
        FROM (FROM {UNNEST_RELATIONSHIPS}, blocked) ANTI JOIN known USING (relationship, from_id, to_id)),
    measured AS (
        SELECT relationship, label, unnest({_MEASURES}) AS measure, unnest([{", ".join(_MEASURES)}]) AS amount
        FROM examples),
    confusion AS (
        SELECT relationship, threshold,
               count(*) FILTER (label = 1 AND similarity_score >= threshold) AS true_positives,
               count(*) FILTER (label = 0 AND similarity_score >= threshold) AS false_positives,
               count(*) FILTER (label = 1 AND similarity_score < threshold) AS false_negatives,
               count(*) FILTER (label = 0 AND similarity_score < threshold) AS true_negatives,
               avg((label = (similarity_score >= threshold)::INT)::INT) AS accuracy
        FROM (FROM {UNNEST_RELATIONSHIPS}, unnest([2, 3, 4, 5]) AS t(threshold)) LEFT JOIN examples USING (relationship)
        GROUP BY relationship, threshold)"""

SIBLING_TRAINING_SET = f"""{_WITH_EXAMPLES}
    SELECT from_id, to_id, label, {", ".join(FEATURES)} FROM examples WHERE relationship = 'sibling'"""

DENSE_IDS = f"""
    SELECT id, row_number() OVER (ORDER BY id) AS dense_id
    FROM (SELECT DISTINCT unnest([from_id, to_id]) AS id FROM ({SIBLING_TRAINING_SET}))"""

CLASS_BALANCE = f"""{_WITH_EXAMPLES}
    SELECT r.relationship, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
           count(c.from_id) FILTER (label = 1) AS candidate_positives,
           count(k.from_id) FILTER (label = 0) AS reversed_negatives
    FROM {UNNEST_RELATIONSHIPS} LEFT JOIN examples e ON e.relationship = r.relationship
    LEFT JOIN blocked c ON c.from_id = e.from_id AND c.to_id = e.to_id
    LEFT JOIN known k ON k.relationship = e.relationship AND k.from_id = e.to_id AND k.to_id = e.from_id
    GROUP BY r.relationship"""

FEATURE_PROFILE = f"""{_WITH_EXAMPLES},
    flagged AS (
        SELECT *, amount = 100 OR amount = if(measure = 'age_diff', 10, -1) AS missing
        FROM measured WHERE relationship = 'sibling' AND measure <> 'similarity_score')
    SELECT label, measure AS feature, count(*) AS pair_count, count(*) FILTER (missing) AS missing_count,
           min(amount) FILTER (NOT missing) AS min_value, max(amount) FILTER (NOT missing) AS max_value,
           avg(amount) FILTER (NOT missing) AS mean_value
    FROM flagged GROUP BY ALL"""

SCORE_CONFUSION = f"{_WITH_EXAMPLES} SELECT * FROM confusion"

SCORE_CLASS_REPORT = f"""{_WITH_EXAMPLES},
    classes AS (
        SELECT relationship, unnest(['0', '1']) AS report_row, unnest([true_negatives, true_positives]) AS correct,
               unnest([true_negatives + false_negatives, true_positives + false_positives]) AS predicted,
               unnest([true_negatives + false_positives, true_positives + false_negatives]) AS support
        FROM confusion WHERE threshold = 3),
    report AS (
        SELECT relationship, report_row, coalesce(correct / nullif(predicted, 0), 0) AS precision_value,
               coalesce(correct / nullif(support, 0), 0) AS recall_value,
               coalesce(2 * precision_value * recall_value / nullif(precision_value + recall_value, 0), 0) AS f1_value,
               support
        FROM classes)
    SELECT * FROM report
    UNION ALL
    SELECT relationship, 'macro', avg(COLUMNS('_value')), sum(support)::BIGINT FROM report GROUP BY relationship
    UNION ALL
    SELECT relationship, 'weighted', sum(COLUMNS('_value') * support) / greatest(sum(support), 1), sum(support)::BIGINT
    FROM report GROUP BY relationship"""

FEATURE_ROC_CURVES = f"""{_WITH_EXAMPLES},
    steps AS (
        SELECT measure, amount AS threshold, sum(label) AS positives, sum(1 - label) AS negatives
        FROM measured WHERE relationship = 'sibling' GROUP BY ALL
        UNION ALL SELECT measure, NULL, 0, 0 FROM {_UNNEST_MEASURES})
    SELECT measure, row_number() OVER downwards - 1 AS point_no, threshold,
           sum(positives) OVER downwards::BIGINT AS true_positives,
           sum(negatives) OVER downwards::BIGINT AS false_positives,
           true_positives / nullif(sum(positives) OVER (PARTITION BY measure), 0) AS tpr,
           false_positives / nullif(sum(negatives) OVER (PARTITION BY measure), 0) AS fpr
    FROM steps WINDOW downwards AS (PARTITION BY measure ORDER BY threshold DESC NULLS FIRST)"""

# Compute AUC from the Mann-Whitney U statistic, using average ranks for ties.
FEATURE_AUC = f"""{_WITH_EXAMPLES},
    mean_ranks AS (
        SELECT *, rank() OVER (PARTITION BY relationship, measure ORDER BY amount)
                  + (count(*) OVER (PARTITION BY relationship, measure, amount) - 1) / 2 AS mean_rank
        FROM measured)
    SELECT relationship, measure,
           (avg(mean_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS auc
    FROM (FROM {UNNEST_RELATIONSHIPS}, {_UNNEST_MEASURES}) LEFT JOIN mean_ranks USING (relationship, measure)
    GROUP BY relationship, measure"""

_BIN_EXPRS = ", ".join(
    f"len([bound FOR bound IN {list(bounds)}::DOUBLE[] IF bound < {name}])"
    for name, bounds in LEVEL_BOUNDS.items()
)
_BIN_COUNTS = f"""
    SELECT feature, level, count(*) AS pairs
    FROM (SELECT unnest({list(FEATURES)}) AS feature, unnest([{_BIN_EXPRS}]) AS level FROM blocked) GROUP BY ALL"""
_WITH_TRAINING_RECORDS = build_comparison_ctes(
    f"SELECT '' AS tenant, * FROM ({loaded_rows_sql('train_records')})"
)

FEATURE_DRIFT = f"""
    WITH counts AS (
        SELECT feature, coalesce(o.pairs, 0) + 0.5 AS old_count, coalesce(n.pairs, 0) + 0.5 AS new_count
        FROM ({_WITH_TRAINING_RECORDS} {_BIN_COUNTS}) o
        FULL JOIN ({WITH_REGISTRY} {_BIN_COUNTS}) n USING (feature, level)),
    shares AS (
        SELECT feature, old_count / sum(old_count) OVER (PARTITION BY feature) AS p,
               new_count / sum(new_count) OVER (PARTITION BY feature) AS q
        FROM counts)
    SELECT feature, sum((q - p) * ln(q / p)) AS stability_index, stability_index > 0.2 AS drifted
    FROM shares GROUP BY feature"""
