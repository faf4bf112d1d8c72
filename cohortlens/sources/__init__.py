"""Readers and writers for the project's inputs and reports."""

from cohortlens.sources.tables import read_table, table_path
from cohortlens.sources.schemas import (
    CORPUS_SCHEMA, FILMS_SCHEMA, RATINGS_SCHEMA, REQUESTS_SCHEMA,
    TOPIC_RECORD_SCHEMA, VISIT_SCHEMA, VISITS_SCHEMA,
)

__all__ = [
    "read_table", "table_path", "CORPUS_SCHEMA", "FILMS_SCHEMA",
    "RATINGS_SCHEMA", "REQUESTS_SCHEMA", "TOPIC_RECORD_SCHEMA", "VISIT_SCHEMA", "VISITS_SCHEMA",
]
