"""Helpers for inspecting the physical plans of a job's writes and counting the rows it reads."""

import re
from contextlib import contextmanager
from unittest import mock

from pyspark import Accumulator
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F


@contextmanager
def written_plans():
    """Capture the physical plan of every persistent or temporary table written in the context."""
    plans = []

    def with_plan_capture(method):
        def write(writer, *args, **kwargs):
            df = writer._df
            explain = df.sparkSession._jvm.PythonSQLUtils.explainString
            plans.append(explain(df._jdf.queryExecution(), "formatted"))
            return method(writer, *args, **kwargs)

        return write

    methods = {
        name: with_plan_capture(getattr(DataFrameWriter, name))
        for name in ("save", "parquet")
    }
    with mock.patch.multiple(DataFrameWriter, **methods):
        yield plans


def count_shuffles_with_column(column_pattern: str, plans: list[str]) -> int:
    """Count the shuffles whose input includes a column matching the regex."""
    shuffle_inputs = re.findall(r"\) Exchange\n(Input.*)", "\n".join(plans))
    return sum(
        bool(re.search(rf"\b({column_pattern})#", columns))
        for columns in shuffle_inputs
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator incremented each time a row is read."""
    read_count = df.sparkSession.sparkContext.accumulator(0)
    increment_udf = F.udf(
        lambda: read_count.add(1) is None, "boolean"
    ).asNondeterministic()
    return df.filter(increment_udf()), read_count
