"""DuckDB reference SQL for the expected results of the family, household and duplicate queries."""

from kinweave.queries.pair_rules_sql import (
    JOIN_BOTH_RECORDS,
    KNOWN_LABELS,
    SCORE,
    WITH_REGISTRY,
)

_WITH_LINKS = f"""
    WITH RECURSIVE known AS ({KNOWN_LABELS}),
    links AS (SELECT * FROM known WHERE from_id <> to_id),
    mutual AS (SELECT from_id, to_id, relationship FROM links UNION SELECT to_id, from_id, relationship FROM links),
    parents AS (
        SELECT from_id AS parent, to_id AS child, relationship FROM links WHERE relationship IN ('father', 'mother'))"""


def _connected_components_sql(edges: str) -> str:
    """Return SQL that labels each vertex with the minimum id in its connected component; ``edges`` must be symmetric."""
    return f"""
        WITH RECURSIVE reach(id, root) USING KEY (id) AS (
            SELECT DISTINCT from_id, from_id FROM {edges}
            UNION ALL
            SELECT e.to_id, min(reach.root)
            FROM reach JOIN {edges} e ON e.from_id = reach.id JOIN recurring.reach so_far ON so_far.id = e.to_id
            WHERE reach.root < so_far.root GROUP BY e.to_id)
        SELECT * FROM reach"""


FAMILIES = f"""{_WITH_LINKS}
    SELECT id, coalesce(root, id) AS family_id, count(*) OVER (PARTITION BY coalesce(root, id)) AS family_size
    FROM registry LEFT JOIN ({_connected_components_sql("mutual")}) USING (id)"""

CANDIDATE_CLUSTERS = f"""{WITH_REGISTRY},
    edges AS MATERIALIZED (
        SELECT unnest([from_id, to_id]) AS from_id, unnest([to_id, from_id]) AS to_id
        FROM undirected WHERE similarity_score >= 4)
    SELECT id, root AS cluster_id, count(*) OVER (PARTITION BY root) AS cluster_size, link_count
    FROM ({_connected_components_sql("edges")})
    JOIN (SELECT from_id AS id, count(*) AS link_count FROM edges GROUP BY 1) USING (id)"""

DUPLICATE_PERSONS = f"""
    WITH persons AS (
        SELECT id AS from_id, min(id) OVER same AS to_id, count(*) OVER same AS record_count
        FROM registry
        WHERE regexp_full_match(ssn, '[0-9]{{9}}') AND ssn <> repeat(ssn[1], 9) AND dob IS NOT NULL AND sex IS NOT NULL
        WINDOW same AS (PARTITION BY ssn, dob, sex))
    SELECT from_id AS id, to_id AS person_id, record_count,
           CASE WHEN from_id <> to_id THEN {SCORE} END AS similarity_score
    FROM persons {JOIN_BOTH_RECORDS} WHERE record_count > 1"""

_MODE_EXPRS = {
    name: f"""(SELECT {name} FROM members m WHERE m.person_id = persons.id AND {name} <> ''
               GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1) AS {name}"""
    for name in ("last_name", "middle_name", "phone", "zip", "city", "state", "address")
}
MERGED_PERSONS = f"""
    WITH members AS (SELECT * EXCLUDE (similarity_score) FROM registry JOIN ({DUPLICATE_PERSONS}) USING (id))
    SELECT * EXCLUDE (person_id) REPLACE ({", ".join(_MODE_EXPRS.values())}) FROM members persons WHERE id = person_id
    UNION ALL SELECT *, 1 FROM registry ANTI JOIN members USING (id)"""

ANCESTORS = f"""{_WITH_LINKS},
    paths(id, ancestor_id, visited) AS (
        SELECT child, parent, [child] FROM parents
        UNION
        SELECT id, parent, list_append(visited, child)
        FROM paths JOIN parents ON child = ancestor_id WHERE NOT list_contains(visited, parent))
    SELECT id, ancestor_id, min(len(visited))::INT AS generations FROM paths GROUP BY ALL"""

INFERRED_SIBLINGS = f"""{_WITH_LINKS}
    SELECT a.child AS first_id, b.child AS second_id, bool_or(relationship = 'mother') AS same_mother,
           bool_or(relationship = 'father') AS same_father,
           EXISTS (FROM mutual m WHERE from_id = a.child AND to_id = b.child AND m.relationship IN ('sibling', 'twins'))
           AS labelled
    FROM parents a JOIN parents b USING (parent, relationship) WHERE a.child < b.child GROUP BY a.child, b.child"""

EXTENDED_KIN = f"""{_WITH_LINKS},
    siblings AS (
        SELECT from_id, to_id FROM mutual WHERE relationship IN ('sibling', 'twins')
        UNION SELECT a.child, b.child FROM parents a JOIN parents b USING (parent) WHERE a.child <> b.child),
    kin AS (
        SELECT a.child AS id, b.parent AS relative_id, 'grandparent' AS kinship
        FROM parents a JOIN parents b ON b.child = a.parent
        UNION SELECT child, to_id, 'aunt_uncle' FROM parents JOIN siblings ON from_id = parent
        UNION SELECT a.child, b.child, 'cousin'
        FROM parents a JOIN siblings ON from_id = a.parent JOIN parents b ON b.parent = to_id)
    SELECT * FROM kin WHERE id <> relative_id"""

LABEL_CONFLICTS = f"""{_WITH_LINKS},
    checked AS (
        SELECT l.*, relationship IN ('father', 'mother') AS is_parent, a.sex, a.dob - b.dob AS days_younger,
               replace(relationship, 'twins', 'sibling') AS kind
        FROM links l {JOIN_BOTH_RECORDS}),
    problems AS (
        SELECT *, 'parent_sex' AS problem FROM checked WHERE relationship || ':' || sex IN ('father:F', 'mother:M')
        UNION ALL SELECT *, 'parent_not_older' FROM checked WHERE is_parent AND days_younger >= 0
        UNION ALL SELECT *, 'twins_apart' FROM checked WHERE relationship = 'twins' AND abs(days_younger) > 1
        UNION ALL SELECT *, 'several_parents' FROM checked c
        WHERE EXISTS (FROM parents p WHERE child = to_id AND parent <> from_id AND p.relationship = c.relationship)
        UNION ALL SELECT *, 'mutual_parents' FROM checked
        WHERE is_parent AND EXISTS (FROM parents WHERE parent = to_id AND child = from_id)
        UNION ALL SELECT *, 'mixed_relationships' FROM checked c
        WHERE EXISTS (FROM mutual m WHERE m.from_id = c.from_id AND m.to_id = c.to_id
                                      AND replace(m.relationship, 'twins', 'sibling') <> kind))
    SELECT from_id, to_id, relationship, problem FROM problems
    UNION ALL SELECT *, 'self_pair' FROM known WHERE from_id = to_id"""

HOUSEHOLD_PROFILE = f"""{_WITH_LINKS},
    at_home AS (SELECT from_id FROM mutual {JOIN_BOTH_RECORDS} WHERE a.zip = b.zip AND a.address = b.address)
    SELECT zip, address, count(*) AS residents, count(DISTINCT last_name) FILTER (last_name <> '') AS surnames,
           count(*) FILTER (dob > DATE '2006-01-01') AS minors,
           count(*) FILTER (id IN (FROM at_home)) AS related_residents
    FROM registry WHERE zip <> '' AND address <> '' GROUP BY zip, address HAVING count(*) > 1"""
