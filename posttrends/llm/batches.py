"""Arrow plumbing shared by the text operators.

White space means the six ASCII characters 0x20 and 0x09-0x0D everywhere,
which is exactly what ``bytes.split()`` splits on; a word is a run of
anything else. ``bytes.lower()`` lower-cases A-Z and nothing else.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

TextFunction = Callable[[list], list]
ArrowFunction = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# What tasks of a worker process hand on to each other, and whether the present task uses it.
_held: dict = {}
_used: list = []


def held_by_worker(make: Callable, *args: object) -> object:
    """``make(*args)``, kept for later tasks of the worker until a task comes that does not ask for it."""
    key = (make.__qualname__, args)
    if key not in _held:
        _held.clear()
        _held[key] = make(*args)
    _used.append(key)
    return _held[key]


def tidy(run: ArrowFunction) -> ArrowFunction:
    """The same function for a task that leaves no memory behind but what ``held_by_worker`` keeps.

    Workers live on from stage to stage; memory that a task has freed would
    otherwise stay with its process and add up to what others need.
    """
    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _used.clear()
        try:
            for batch in run(batches):
                if not _used:
                    _held.clear()
                yield batch
        finally:
            pa.default_memory_pool().release_unused()
            # Of the GNU C library; others return freed memory by themselves.
            if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
                trim(0)

    return whole


def text_bytes(column: pa.Array) -> list:
    """The UTF-8 bytes of a string column, None where it is null."""
    binary = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(binary).to_pylist()


def add_text_columns(df: DataFrame, text_col: str, fields: list[T.StructField],
                     make: Callable[[], TextFunction]) -> DataFrame:
    """Append columns that are computed from one text column, keeping every row.

    ``make`` is called once per task and returns a function from a list of
    texts (bytes or None) to one list or Arrow array of values per field. Rows keep their
    partition, so nothing is shuffled. Columns of ``df`` that have the name
    of a new one are replaced.
    """
    new = {f.name.lower() for f in fields}
    df = df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in new or c == text_col])
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    schema = T.StructType(kept + list(fields))
    names, kept_names = [f.name for f in fields], [f.name for f in kept]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function, types = make(), to_arrow_schema(T.StructType(fields))
        for batch in batches:
            values = function(text_bytes(batch.column(text_col)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept_names),
                 *(v.cast(types.field(n).type) if isinstance(v, pa.Array) else pa.array(v, type=types.field(n).type)
                   for n, v in zip(names, values, strict=True))],
                names=kept_names + names)

    return df.mapInArrow(tidy(run), schema)
