"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playlog.sources.tables import new_output


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared work folder and read back.

    Cuts the lineage so that later steps, and retries after a lost executor,
    read the files instead of computing them again.
    """
    path = new_output(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
