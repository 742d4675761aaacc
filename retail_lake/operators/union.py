"""Stacking a model's available inputs by column name."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_sources(inputs: Sequence[DataFrame | None]) -> DataFrame:
    """Stack the present inputs by column name, keeping repeats.

    Columns follow the first input, then each new column of later inputs in their order; a column
    an input lacks is null there. Absent (None) inputs are skipped; none present is an error.
    A union adds no shuffle.
    """
    present = [df for df in inputs if df is not None]
    if not present:
        raise ValueError("union_sources: no input is available")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), present)
