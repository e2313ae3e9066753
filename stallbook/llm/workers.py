"""Running the Python steps of an operator on the executors, over Arrow batches."""

import io
from collections.abc import Callable, Iterator
from functools import cache, partial
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stallbook.sources.scratch import session_folder

# So many rows of a batch exist as Python objects at a time.
ROW_BATCH_SIZE = 128
# Both the executor and its worker hold several copies of a batch, all of them outside the heap.
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ship_lock = Lock()


class Memo(dict):
    """Remembers a function's results for short strings, and starts afresh when it is full."""

    LONGEST_KEY = 32

    def __init__(self, function: Callable[[str], object], capacity: int = 690_000):
        self._function = function
        self._capacity = capacity

    def __missing__(self, key: str):
        value = self._function(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value


def make_row_udf(
    spark: SparkSession, function: Callable, returns: str, model: object = None
) -> Callable[..., Column]:
    """A column function that calls ``function`` with the values of its arguments in each row.

    A session that sets no size for Arrow batches gets ``BATCH_BYTES``.

    Args:
        returns: The type of the result in DDL. Structs are returned as tuples.
        model: Passed ahead of the values, if given. It is broadcast, so its size must be bounded,
            and each worker keeps its copy from one task to the next.
    """
    ship_library(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    shared = None if model is None else spark.sparkContext.broadcast(model)
    kind = DataType.fromDDL(returns)
    arrow_kind = to_arrow_type(kind)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        call = function if shared is None else partial(function, shared.value)
        for batch in batches:
            for start in range(0, len(batch), ROW_BATCH_SIZE):
                columns = batch.slice(start, ROW_BATCH_SIZE).flatten()
                yield pa.array(
                    list(map(call, *(c.to_pylist() for c in columns))), arrow_kind
                )

    apply.__name__ = getattr(function, "func", function).__name__
    # The mark keeps the optimizer from copying the call into every filter on its result.
    udf = F.arrow_udf(apply, kind).asNondeterministic()
    return lambda *columns: udf(F.struct(*columns))


def ship_library(context: SparkContext) -> None:
    """Send this library to the executors, so that it need only be installed where a job starts."""
    with _ship_lock:
        _ship_once(context)


@cache
def _ship_once(context: SparkContext) -> None:
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return
    archive = io.BytesIO()
    with ZipFile(archive, "w") as sources:
        for module in package.rglob("*.py"):
            sources.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    folder = session_folder(SparkSession.active())
    folder.create(f"{package.name}-modules.zip", archive.getvalue())
    context.addPyFile(f"{folder.path}/{package.name}-modules.zip")
