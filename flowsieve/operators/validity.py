"""The validity split: rows fit for scoring versus a quarantine of rows with null, NaN or
infinite features. Scoring never sees a row the assembler would reject."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.ml.pipeline import bad_feature_count
from flowsieve.schema import FEATURES


def flag_valid(df: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Add ``bad_features`` (how many features are null, NaN or infinite) and ``valid``."""
    return df.withColumn("bad_features", bad_feature_count(features or FEATURES)).withColumn(
        "valid", F.col("bad_features") == 0
    )


def split_valid(df: DataFrame, features: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)`` halves of ``df``; together they hold every row once."""
    flagged = flag_valid(df, features)
    return flagged.where("valid"), flagged.where(~F.col("valid"))
