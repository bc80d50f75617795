"""Brute-force reference implementations in pure Python, used to verify the Spark operators."""

from collections import defaultdict
from datetime import date
from functools import cache
from itertools import combinations, groupby

from kinweave.settings import ComparisonSettings


@cache
def levenshtein(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for row, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [row]
        for column, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[column] + (char_a != char_b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def normalized_edit_distance(a: str | None, b: str | None) -> float:
    if None in (a, b):
        return -1.0 if a == b else 100.0
    return levenshtein(a, b) / max(len(a), len(b)) if a + b else 1.0


def sound_code(name: str | None) -> str | None:
    groups = ("BFPV", "CGJKQSXZ", "DT", "L", "MN", "R")
    letter_to_digit = {
        letter: str(code)
        for code, letters in enumerate(groups, 1)
        for letter in letters
    }
    if not name:
        return None
    return (
        name[0]
        + "".join(digit for digit, _ in groupby(name[1:], letter_to_digit.get) if digit)
    ).ljust(4, "0")[:4]


def compute_age(dob: date, as_of: date) -> int:
    return as_of.year - dob.year - ((as_of.month, as_of.day) < (dob.month, dob.day))


def score(a: dict, b: dict) -> float:
    name_matches = sum(
        normalized_edit_distance(a[field], b[field]) <= 0.5
        for field in ("last_name", "middle_name")
    )
    location_matches = sum(
        a[field] is not None and a[field] == b[field] for field in ("state", "city")
    )
    is_close_in_age = (
        bool(a["dob"] and b["dob"]) and abs((a["dob"] - b["dob"]).days) / 36525 <= 0.55
    )
    return float(name_matches + location_matches + is_close_in_age)


def compute_features(a: dict, b: dict, as_of: date) -> tuple:
    def compare_exact(field: str) -> int:
        return -1 if None in (a[field], b[field]) else int(a[field] == b[field])

    known_dobs = [record["dob"] for record in (a, b) if record["dob"]]
    if len(known_dobs) == 2:
        age_diff = sorted([-1.0, (a["dob"] - b["dob"]).days / 36525, 1.0])[1]
    else:
        age_diff = 100.0 if known_dobs else 10.0
    return (
        *(
            normalized_edit_distance(a[field], b[field])
            for field in ("last_name", "phone", "middle_name", "zip", "city")
        ),
        age_diff,
        {-1: -1, 0: 1, 1: 0}[compare_exact("sex")],
        compare_exact("ssn"),
        compare_exact("state"),
        normalized_edit_distance(a["address"], b["address"]),
        *({"M": 0, "F": 1}.get(record["sex"], -1) for record in (a, b)),
        *(
            (
                (compute_age(r["dob"], as_of) >= 18)
                + (compute_age(r["dob"], as_of) > 50)
                if r["dob"]
                else -1
            )
            for r in (a, b)
        ),
    )


def build_pair_row(a: dict, b: dict, settings: ComparisonSettings) -> tuple:
    return (a["id"], b["id"], score(a, b), *compute_features(a, b, settings.as_of))


def get_block_entries(record: dict) -> list[tuple[str, str]]:
    def get_prefix(field: str, length: int | None, default: str) -> str:
        return default if record[field] is None else record[field][:length]

    soundex_code = sound_code(record["last_name"]) or "NULL"
    last_name = record["last_name"] or ""
    address = record["address"] or ""
    entries = [
        (
            f"N_{soundex_code}_{get_prefix('last_name', 6, 'NULL')}",
            f"{last_name}|{address}",
        ),
        (
            f"A_{get_prefix('zip', 3, 'NA')}_{get_prefix('address', 6, 'NA')}",
            f"{address}|{last_name}",
        ),
    ]
    if record["dob"]:
        year = record["dob"].year
        entries.append(
            (
                f"D_{year}_{get_prefix('sex', None, 'NA')}_{soundex_code}",
                f"{year}|{record['sex'] or ''}|{last_name}",
            )
        )
    return entries


def blocks(records: list[dict]) -> dict[str, list[dict]]:
    """Group records by block key, ordering each block by sort key and ID."""
    records_by_block = defaultdict(dict)
    for record in records:
        for block_key, sort_key in get_block_entries(record):
            records_by_block[block_key][sort_key, record["id"]] = record
    return {
        key: [block[rank_key] for rank_key in sorted(block)]
        for key, block in records_by_block.items()
    }


def blocked_pairs(
    records: list[dict], settings: ComparisonSettings, block_filter=lambda key: True
) -> set[tuple]:
    return {
        build_pair_row(a, b, settings)
        for key, block in blocks(records).items()
        if settings.min_block_size <= len(block) <= settings.max_block_size
        and block_filter(key)
        for start in range(0, len(block), settings.window_step)
        for a, b in combinations(block[start : start + settings.window_size], 2)
        if score(a, b) >= settings.similarity_threshold
    }


def all_pairs(records: list[dict], settings: ComparisonSettings) -> set[tuple]:
    return {
        build_pair_row(a, b, settings)
        for a, b in combinations(sorted(records, key=lambda record: record["id"]), 2)
    }


def shortest_path_lengths(edges, source) -> dict:
    """Return the hop count from ``source`` to every reachable vertex, using breadth-first search."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    distances, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbor in adjacency[vertex] - distances.keys():
            distances[neighbor] = distances[vertex] + 1
            queue.append(neighbor)
    return distances


def components(edges) -> dict:
    """Map each non-isolated vertex to the set of vertices in its connected component."""
    undirected_edges = [edge for a, b in edges if a != b for edge in ((a, b), (b, a))]
    component_by_vertex = {}
    for vertex, _ in undirected_edges:
        if vertex not in component_by_vertex:
            members = set(shortest_path_lengths(undirected_edges, vertex))
            component_by_vertex.update(dict.fromkeys(members, members))
    return component_by_vertex


def auc(positives, negatives) -> float:
    return sum((p > n) + (p == n) / 2 for p in positives for n in negatives) / (
        len(positives) * len(negatives)
    )


def parse_csv(text: str, delimiter: str) -> tuple[list[list[str]], bool]:
    """Return the records before the first malformed one, and whether a malformed record was found."""
    records = []
    fields = []
    value = ""
    state = "start"
    for char in text + "\n":
        if state == "quoted":
            state, value = ("closed", value) if char == '"' else (state, value + char)
        elif char == '"':
            if state == "plain":
                return records, True
            state, value = "quoted", value + '"' * (state == "closed")
        elif char in (delimiter, "\r", "\n"):
            if char == delimiter or fields or state != "start":
                fields.append(value)
            if char != delimiter and fields:
                records, fields = [*records, fields], []
            value, state = "", "start"
        elif state == "closed":
            return records, True
        else:
            state, value = "plain", value + char
    return records, state == "quoted"
