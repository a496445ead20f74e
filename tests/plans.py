"""Helpers for inspecting Spark physical plans."""

import contextlib
import io

from pyspark.sql import DataFrame


def get_executed_plan(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()
