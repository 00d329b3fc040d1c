"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelane.llm.texts import sanitised_text


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def document_key() -> Column:
    """Return a composite key of id and text hash that identifies a document even if ids are null or reused.

    Keys sort by id, with null ids last.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("anonymous"),
        "doc_id",
        F.xxhash64("text").alias("digest"),
    )


def hash_sample(df: DataFrame, key: str, size: int, seed: int = 0) -> DataFrame:
    """Deterministically sample up to `size` rows, taking those with the smallest hashes of the unique `key`.

    A pre-filter keeps about twice that many rows, which bounds the final task's input regardless of the size of `df`.
    """
    key_hash = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 1)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(key_hash <= fraction * 2.0**63).orderBy(key_hash, key).limit(size)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Return `text` and `label` for at most `max_examples` labelled documents, sampled by a hash of their ids.

    `labels` has `doc_id` and `label`. Null ids, labels other than 0 and 1, and ids with conflicting
    labels are ignored. An id with several texts gives one example, using its lexicographically smallest text.
    """
    consistent_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("largest"))
        .filter(F.col("label") == F.col("largest"))
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(hash_sample(consistent_labels, "doc_id", max_examples)), "doc_id"
    )
    return (
        sampled_docs.groupBy("doc_id", "label")
        .agg(F.min(sanitised_text()).alias("text"))
        .select("text", "label")
    )
