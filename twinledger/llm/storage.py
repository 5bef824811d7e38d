"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from twinledger.session import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once under the session's checkpoint folder and read it back.

    Later steps then read files that outlive any executor, instead of computing the table again.
    """
    path = f"{shared_dir(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
