"""Computing new columns in Python while all others pass by untouched.

Values that travel through pandas change where a column has a NULL: 64-bit ids
become floating-point numbers and lose their last digits.  Here such columns
stay Arrow arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridelake.llm.workspace import send_package


def add_computed(
    df: DataFrame, keep: Sequence[str], inputs: Sequence[str], compute: Callable[..., Sequence[Sequence]], added: str, rows: int = 1024
) -> DataFrame:
    """The columns ``keep`` of ``df`` as they are, and those named by the schema ``added``, one row for each row.

    ``compute`` gets a list of values for each column of ``inputs``, for at most
    ``rows`` rows at a time, and returns a sequence of values for each new column.
    """
    send_package(df.sparkSession)
    new = StructType.fromDDL(added)
    fields = to_arrow_schema(new)
    keep, inputs = list(keep), list(inputs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                made = compute(*(part.column(name).to_pylist() for name in inputs))
                yield pa.RecordBatch.from_arrays(
                    [part.column(name) for name in keep] + [pa.array(v, f.type) for v, f in zip(made, fields)],
                    names=[*keep, *fields.names],
                )

    schema = StructType([df.schema[name] for name in keep] + new.fields)
    return df.select(*dict.fromkeys([*keep, *inputs])).mapInArrow(run, schema)
