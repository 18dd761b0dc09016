"""Document helpers shared by the operators: text sanitization, document keys, the held-out split, and filtering."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitized_text() -> Column:
    """Return the `text` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave other characters unchanged. Pure ASCII text uses `lower`, which is much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% held out from training. Documents with a null id are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(True)
    )


def document_key() -> Column:
    """Return a non-null composite key of `doc_id` and a text hash, to distinguish rows with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `doc` key, cast to the type that tasks return, and the full sanitized `text`."""
    return docs.select(
        document_key().cast(document_key_type(docs)).alias("doc"),
        sanitized_text().alias("text"),
    )


def document_key_type(docs: DataFrame) -> str:
    """Return the SQL type of `document_key`."""
    return docs.select(document_key()).schema[0].dataType.simpleString()


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def drop_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join `docs` by document key against the `doc` column of `excluded_docs`. Remaining rows are unchanged."""
    join_key = unique_column_name(docs, "doc")
    return docs.join(
        excluded_docs.select(F.col("doc").alias(join_key)),
        document_key() == F.col(join_key),
        "left_anti",
    )


def drop_documents_and_deduplicate(
    docs: DataFrame, excluded_docs: DataFrame
) -> DataFrame:
    """Filter like `drop_documents`, and also deduplicate by id and text. Texts are shuffled only once."""
    join_key = unique_column_name(docs, "doc")
    # Stored keys have nullable fields. Casting to the same type lets the deduplication and the join share one shuffle.
    deduplicated = docs.withColumn(
        join_key, document_key().cast(document_key_type(docs))
    ).dropDuplicates([join_key])
    return deduplicated.join(
        excluded_docs.select(F.col("doc").alias(join_key)), join_key, "left_anti"
    ).drop(join_key)
