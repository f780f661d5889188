"""Column layout of the loan tables, and the names the jobs agree on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

# The model's nine features, in the order of the feature vector.
MODEL_FEATURES = ["f674", "f2", "f67", "f471", "f766", "f670", "f596", "f332", "f464"]

# Text columns that hold a code rather than a number.
CODE_COLUMNS = ["f777"]

# Key, context and target columns: never candidate features.
KEY_COLUMN = "id"
NON_FEATURES = ["id", "borrower_id", "loaded_on", "batch_date", "received_at", "loss"]
LOSS = "loss"

# Columns returned by the history-shaped queries (dedup, samples, merges).
HISTORY_VIEW = [
    "id", "borrower_id", "loaded_on",
    "f674", "f2", "f67", "f471", "f766", "f670", "f596", "f332", "f464",
    "f139", "f275", "f391", "f535", "f627", "f777",
    "f433", "loss",
]

CHAMPION = "champion"
CHALLENGER = "challenger"


def is_feature(name: str) -> bool:
    return name.startswith("f") and name[1:].isdigit()


def feature_columns(df: DataFrame) -> list[str]:
    """All f<n> columns of a table, in table order."""
    return [f.name for f in df.schema.fields if is_feature(f.name)]


def text_number_columns(df: DataFrame) -> list[str]:
    """Feature columns stored as text that hold numbers (everything but codes)."""
    return [f.name for f in df.schema.fields
            if is_feature(f.name) and isinstance(f.dataType, StringType)
            and f.name not in CODE_COLUMNS]


def candidate_features(df: DataFrame) -> list[str]:
    """Features a model may use: every f<n> column except the codes."""
    return [c for c in feature_columns(df) if c not in CODE_COLUMNS]
