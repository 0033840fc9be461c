"""Running Python functions over texts inside Spark tasks, as Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType


def with_text_columns(
    docs: DataFrame,
    compute: Callable[[list[str | None]], dict[str, Sequence]],
    added: dict[str, pa.DataType],
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with columns that ``compute`` derives from the texts of a batch.

    ``keep`` names the columns of ``docs`` to return (default all); they pass through
    unchanged.  A column of ``docs`` with the name of an added one is replaced.
    """
    names = [c for c in (docs.columns if keep is None else keep) if c not in added]
    fields = [docs.schema[c] for c in names]
    schema = StructType(fields + [StructField(name, from_arrow_type(kind)) for name, kind in added.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = compute(batch.column(text).to_pylist())
            arrays = [batch.column(name) for name in names]
            arrays += [pa.array(columns[name], kind) for name, kind in added.items()]
            yield pa.RecordBatch.from_arrays(arrays, names=[*names, *added])

    return docs.select(*dict.fromkeys([*names, text])).mapInArrow(run, schema)
