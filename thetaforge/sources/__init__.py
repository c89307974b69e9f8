"""Readers and writers for the assessment tables."""

from thetaforge.sources.tables import (
    TableSpec,
    append_abilities,
    append_item_parameters,
    append_probabilities,
    append_with_audit,
    read_abilities,
    read_item_parameters,
    read_responses,
    read_table,
)

__all__ = [
    "TableSpec",
    "append_abilities",
    "append_item_parameters",
    "append_probabilities",
    "append_with_audit",
    "read_abilities",
    "read_item_parameters",
    "read_responses",
    "read_table",
]
