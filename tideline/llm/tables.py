"""Table definitions for a corpus directory, with schemas for the columns that the jobs read."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tideline.sources.datasets import Dataset


def _table(name: str, **columns: DataType) -> Dataset:
    return Dataset(
        name, StructType([StructField(*column) for column in columns.items()])
    )


DOCUMENTS = _table(
    "documents",
    doc_id=LongType(),
    text=StringType(),
    lang=StringType(),
    source=StringType(),
    n_chars=LongType(),
)
LABELS = _table("labels", doc_id=LongType(), quality=IntegerType(), toxic=IntegerType())
EMBEDDINGS = _table("embeddings", vec_id=LongType(), embedding=ArrayType(FloatType()))
CONVERSATIONS = _table(
    "conversations",
    conv_id=LongType(),
    turn=LongType(),
    role=StringType(),
    text=StringType(),
)

TABLES = (DOCUMENTS, LABELS, EMBEDDINGS, CONVERSATIONS)
