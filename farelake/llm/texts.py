"""Helpers shared by the corpus operators: text batches, word memos, stored steps."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from farelake.sources.storage import shared_storage_dir

# Text worked on at once in a Python worker, so that its word lists stay small.
SLICE_BYTES = 1 << 20

# Distinct words in a worker's memo before it starts afresh.
MEMO_WORDS = 1 << 18


def _runs(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Start and length of runs of rows of about `max_bytes`; a longer text is a run of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // max_bytes
    bounds = np.flatnonzero(np.diff(run, prepend=-1))
    for start, stop in zip(bounds, [*bounds[1:], len(texts)]):
        yield int(start), int(stop - start)


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """`texts` in runs of rows of about `max_bytes`."""
    for start, length in _runs(texts, max_bytes):
        yield texts.slice(start, length)


def sliced(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """All rows of `batches`, in batches of about `SLICE_BYTES` of `column`."""
    for batch in batches:
        for start, length in _runs(batch.column(column), SLICE_BYTES):
            yield batch.slice(start, length)


class WordMemo(dict):
    """What `encode` makes of each word, remembered for words met again.

    `encode` takes a list of distinct words and returns one value for each.
    Beyond `limit` words the memo starts afresh but keeps the words before at
    hand, so common words stay known and memory is bounded. Values depend on
    the word alone, never on what came before.
    """

    def __init__(self, encode: Callable[[list], Iterable], limit: int = MEMO_WORDS):
        super().__init__()
        self._encode, self._limit = encode, limit
        self._older: dict = {}

    def forget(self) -> None:
        """Free the memory of all values."""
        self.clear()
        self._older = {}

    def learn(self, words: Iterable) -> None:
        """Make sure that every word of `words` has its value."""
        distinct = set(words)
        new = [w for w in distinct if w not in self]
        if len(self) + len(new) > self._limit:
            self._older = dict(self)
            self.clear()
            new = distinct
        unknown = []
        for word in new:
            value = self._older.get(word)
            if value is None:
                unknown.append(word)
            else:
                self[word] = value
        if unknown:
            self.update(zip(unknown, self._encode(unknown)))


ARROW_TYPES = {
    T.LongType(): pa.int64(),
    T.DoubleType(): pa.float64(),
    T.StringType(): pa.string(),
    T.BooleanType(): pa.bool_(),
    T.BinaryType(): pa.binary(),
}


def struct_of(**kinds: T.DataType) -> T.StructType:
    """A struct type with these fields."""
    return T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])


def struct_array(rows: list[tuple], kind: T.StructType) -> pa.StructArray:
    """Rows of field values as an Arrow array of structs of type `kind`."""
    columns = zip(*rows) if rows else [[] for _ in kind]
    return pa.StructArray.from_arrays(
        [pa.array(c, ARROW_TYPES[f.dataType]) for c, f in zip(columns, kind)], names=kind.names
    )


def _write(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    spark: SparkSession = df.sparkSession
    path = f"{shared_storage_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    schema = df.schema
    df.write.option("compression", "zstd").parquet(path)
    # Spark deletes the shuffle files of finished steps when the driver collects
    # its garbage, which it would seldom do by itself.
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(schema).parquet(path), path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the session's shared folder and read it back.

    The stored rows cut the lineage: a lost executor costs no earlier step.
    The files stay for as long as results that read them may be used.
    """
    return _write(df, name)[0]


@contextmanager
def held(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """`df` stored for the time of a `with` block, whose results must be stored themselves."""
    table, path = _write(df, name)
    yield table
    folder = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
