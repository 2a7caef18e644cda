"""Results of a step kept in shared storage, to be read instead of computed again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pairwatch.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder under ``spark.checkpoint.dir`` and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
