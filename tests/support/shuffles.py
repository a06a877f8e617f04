"""What the plans of a job shuffle."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


def get_shuffle_columns(rows: DataFrame) -> list[set[str]]:
    """The names of the columns in each shuffle of the plan."""
    plan = rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#\d+", columns))
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan)
    ]


@contextmanager
def recorded_shuffles() -> Iterator[list[set[str]]]:
    """The `shuffles_of` everything that the block stores."""
    shuffles, parquet = [], DataFrameWriter.parquet

    def write(writer: DataFrameWriter, *args, **kwargs) -> None:
        shuffles.extend(get_shuffle_columns(writer._df))
        parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write):
        yield shuffles
