"""Shared wrapper for this library's Python UDFs, which always process whole Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def make_arrow_udf(
    function: Callable[..., pa.Array], result_type: DataType | str
) -> Callable[..., Column]:
    """Create an Arrow UDF that evaluates each row only once.

    Catalyst inlines a deterministic UDF into every filter on its result, which would decode each
    message twice. Marking it nondeterministic prevents that, but also blocks predicate pushdown
    through the UDF, so filter on queue or time before decoding.
    """
    return F.arrow_udf(function, result_type).asNondeterministic()
