"""Input tables and raw expense files."""

from spendscope.sources.tables import (
    read_ledger,
    read_profiles,
    read_questions,
    read_rules,
    read_table,
    read_uploads,
)

__all__ = ["read_ledger", "read_profiles", "read_questions", "read_rules", "read_table", "read_uploads"]
