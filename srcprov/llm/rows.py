"""Shared row handling of the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from srcprov.session import checkpoint_dir

BATCH_CHARS = 1_000_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def id_and_text(docs: DataFrame, *beside: str) -> DataFrame:
    """``doc_id``, ``text`` and columns named ``beside`` only, with null texts as empty ones.

    Other columns go, so none can clash with the columns an operator adds.
    """
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *beside)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``BATCH_CHARS`` bytes of text, or one row."""
    for batch in batches:
        start, held = 0, 0
        for i, size in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            if held and held + (size or 0) > BATCH_CHARS:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size or 0
        if batch.num_rows > start:
            yield batch.slice(start)


def map_text(df: DataFrame, make: Callable[..., dict[str, list]], added: str, *beside: str) -> DataFrame:
    """``doc_id`` of every row with the columns that ``make`` gives for its text.

    ``make`` gets the texts of one bounded slice, then the values of each column
    ``beside`` them, and returns the columns of the schema string ``added`` by name.  ``doc_id`` is passed through as it is, so it
    may also be a struct that holds a whole row.  Then ``df`` needs no other ``text``, so
    that each text is sent to the task's Python only once.
    """
    new = StructType.fromDDL(added)
    packed = "text" not in df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(map(unpacked, batches) if packed else batches):
            key = part.column("doc_id")
            cols = make(*(part.column(c).to_pylist() for c in ("text", *beside)))
            yield pa.RecordBatch.from_arrays(
                [key, *(pa.array(cols[f.name], f.type) for f in to_arrow_schema(new))],
                schema=pa.schema([pa.field("doc_id", key.type), *to_arrow_schema(new)]))

    def unpacked(batch: pa.RecordBatch) -> pa.RecordBatch:
        text = pc.struct_field(batch.column("doc_id"), "text")
        return batch.append_column("text", pc.fill_null(text, "") if text.null_count else text)

    rows = df.select("doc_id", *beside) if packed else id_and_text(df, *beside)
    return rows.mapInArrow(run, StructType([rows.schema["doc_id"], *new]))


def whole_rows(docs: DataFrame) -> DataFrame:
    """Rows packed into ``doc_id``, with their ``text``: :func:`map_text` carries them along whatever their columns."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc_id"))


def text_sha256(text: Column) -> Column:
    """SHA-256 of a text; a null text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` and text are in ``kept``, with all their columns.

    ``kept`` has ``doc_id``, ``text_sha256`` and ``times``, how many rows of ``docs``
    have that id and text and should become one.  Rows that share only the id stay apart.  Such repeats are rare, so they
    are only looked for if there are any.
    """
    kept = stored(kept)
    sha = text_sha256(docs["text"])

    def those(some: DataFrame) -> DataFrame:
        return docs.join(some, docs["doc_id"].eqNullSafe(some["doc_id"]) & (sha == some["text_sha256"]), "left_semi")

    if kept.where("times > 1").isEmpty():
        return those(kept)
    repeated = those(kept.where("times > 1"))
    # a null text and an empty one are the same text
    one = repeated.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", sha.alias("sha")).groupBy(
        "doc_id", "sha").agg(F.first("row").alias("row")).select("row.*")
    return those(kept.where("times = 1")).unionAll(one)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and go on from there.

    The plan is cut at that point, several later branches may read it, and the
    files outlive lost executors.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
