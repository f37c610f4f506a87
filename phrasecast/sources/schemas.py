"""DDL schemas for the input tables."""

CORPUS_LINES = (
    "file_id BIGINT, byte_offset BIGINT, folder STRING, written_at TIMESTAMP, "
    "arrived_at TIMESTAMP, line STRING"
)
FRESH_TEXTS = "text_id BIGINT, folder STRING, body STRING"
COUNT_LINES = "run_id BIGINT, line_no BIGINT, line STRING"
SKIP_PATTERNS = "pattern_file STRING, line_no BIGINT, pattern STRING"
MODEL_CELLS = "prefix STRING, word STRING, probability DOUBLE, written_at TIMESTAMP"
ROW_DUMPS = "dump_id BIGINT, fetched_at TIMESTAMP, body STRING"
TERM_REQUESTS = (
    "request_id BIGINT, visitor_id BIGINT, requested_at TIMESTAMP, logged_at TIMESTAMP, "
    "term STRING, next_word STRING"
)
DOCUMENTS = "doc_id BIGINT, text STRING"
PAGES = "page_id BIGINT, html STRING"

SCHEMAS_BY_TABLE = {
    "corpus_lines": CORPUS_LINES,
    "fresh_texts": FRESH_TEXTS,
    "count_lines": COUNT_LINES,
    "skip_patterns": SKIP_PATTERNS,
    "model_cells": MODEL_CELLS,
    "row_dumps": ROW_DUMPS,
    "term_requests": TERM_REQUESTS,
    "documents": DOCUMENTS,
    "pages": PAGES,
}
