"""Names of the tables that jobs write to a namespace."""

RECORDS = "records"
REJECTED_RECORDS = "rejected_records"
LABELS = "labels"
LABEL_VERDICTS = "label_verdicts"
REJECTED_LABELS = "rejected_labels"

REFUSED_FILES = "refused_files"
MALFORMED_LINES = "malformed_lines"
FILE_LINE_COUNTS = "file_line_counts"
NORMALIZED_RECORDS = "normalized_records"
NORMALIZED_CSV = "normalized_csv"
IMPORTED_RECORDS = "imported_records"

RECORD_BLOCKS = "record_blocks"
BLOCK_SIZES = "block_sizes"
BLOCK_SIZE_CHANGES = "block_size_changes"
PAIRS = "processed_records"
POSITIVE_PAIRS = "processed_positive_records"
UNCAPPED_PAIRS = "uncapped_pairs"
BLOCK_YIELDS = "block_yields"
PAIR_PAGES = "pair_pages"
TENANT_PAIRS = "tenant_pairs"
TENANT_SUMMARY = "tenant_summary"

SCORED_EXAMPLES = "scored_examples"
PREDICTIONS = "predictions"
PREDICTION_CHUNKS = "prediction_chunks"
EXPLANATIONS = "explanations"
FOREST_NODES = "forest_nodes"

REJECTED_CHANGES = "rejected_changes"
COMPARED_RECORDS = "compared_records"
PAIR_DIFFERENCES = "pair_differences"
ERASED_PERSONS = "erased_persons"


def relationship_table_name(table: str, relationship: str) -> str:
    """Return the name of a per-relationship table, such as ``predictions_sibling``."""
    return f"{table}_{relationship}"
