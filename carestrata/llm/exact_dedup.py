"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, STOC 1972).

Texts are split into fixed-size blocks, and each distinct block is assigned an integer ID by sorting. Adjacent IDs are
then paired and the pairs assigned IDs in the same way, level by level, until each text has a single ID. IDs come from
comparing values rather than hashes, so two texts have the same `identity` if and only if they are equal.

Only DataFrame expressions are used. Each block is shuffled once, and each level is half the size of the previous one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestrata.functions.arrays import let
from carestrata.llm.documents import (
    ascii_lower,
    drop_documents_and_deduplicate,
    document_key,
    sanitized_text,
)
from carestrata.llm.staging import stage, stage_result
from carestrata.operators.lookup import salted_lookup_join
from carestrata.operators.shape import project, union_all

BLOCK_BYTES = 2048

# Number of hash buckets that values are sorted within. An ID encodes the bucket and the value's rank in it.
_NUM_BUCKETS = 1 << 20
# A text has fewer than 2**31 blocks, so it reduces to a single ID within this many levels.
_LEVELS = 32
# A value is hot if it accounts for more than 1/N of the sample, which also keeps the number of hot values below N.
_HOT_VALUE_ONE_IN = 10_000
# Sample 1/N of the documents to detect hot values. This only mitigates skew and cannot change the result.
_SAMPLE_ONE_IN = 32


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return `doc`, `doc_id`, `identity`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row of `docs`.

    Texts are duplicates if they are identical after lowercasing A-Z, and the largest `doc_id` in each group is kept.
    Null text equals empty text, and texts are never truncated. Null IDs sort lowest. Rows with the same ID and text
    each count toward `group_size` and get the same result; other ties on ID are broken by `doc`. Other columns are
    ignored, and empty input returns no rows.
    """
    identities = stage(_compute_identities(docs, block_bytes))
    groups = identities.groupBy("identity").agg(
        F.max("doc").alias("keeper"), F.count("*").alias("group_size")
    )
    return project(
        salted_lookup_join(
            identities, groups, ["identity"], "inner", spread_by=["doc"]
        ),
        "doc",
        doc_id="doc.doc_id",
        identity="identity",
        keep_id="keeper.doc_id",
        group_size="group_size",
        kept=F.col("doc") == F.col("keeper"),
        text_sha256="text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Deduplicate `docs` to the one row per group selected by `find_exact_duplicates`, preserving all columns."""
    duplicates = stage_result(
        docs.sparkSession,
        lambda: find_exact_duplicates(docs, block_bytes).filter("NOT kept"),
    )
    return drop_documents_and_deduplicate(docs, duplicates)


def _compute_identities(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return `doc`, `text_sha256` and `identity` for each row."""
    items, sample = (
        _split_into_blocks(df, block_bytes)
        for df in (docs, docs.filter(_is_sampled(document_key())))
    )
    levels = []
    for level in range(_LEVELS):
        with_ids = stage(_assign_value_ids(items, sample))
        levels.append(with_ids.withColumn("identity", F.col("name") * _LEVELS + level))
        if (remaining := with_ids.filter("width > 1")).isEmpty():
            break
        items = _pairs(remaining)
        sample = _pairs(remaining.filter(_is_sampled(F.col("doc"))))

    blocks, *pair_levels = levels
    single_block_docs = blocks.filter("width = 1").select(
        "doc", "text_sha256", "identity"
    )
    if not pair_levels:
        return single_block_docs
    # Pairing collapses duplicate rows. Each still has its own first block, so joining to those restores them.
    first_blocks = blocks.filter("width > 1 AND position = 0").select(
        "doc", "text_sha256"
    )
    final_ids = union_all(
        *(
            level_df.filter("width = 1").select("doc", "identity")
            for level_df in pair_levels
        )
    )
    return union_all(
        single_block_docs, salted_lookup_join(first_blocks, final_ids, ["doc"], "inner")
    )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into `width` blocks, each with a `position` and `value`. Empty text yields one empty block."""
    texts = project(
        docs, doc=document_key(), content=ascii_lower(sanitized_text()).cast("binary")
    )

    def build_blocks(content: Column) -> Column:
        num_blocks = F.greatest(F.ceil(F.length(content) / block_bytes), F.lit(1)).cast(
            "int"
        )

        def build_block(position: Column) -> Column:
            return F.struct(
                F.col("doc"),
                position.alias("position"),
                num_blocks.alias("width"),
                F.substring(content, position * block_bytes + 1, block_bytes).alias(
                    "value"
                ),
                F.when(position == 0, F.sha2(content, 256)).alias("text_sha256"),
            )

        return F.transform(F.sequence(F.lit(0), num_blocks - 1), build_block)

    return texts.select(F.inline(let(F.col("content"), build_blocks)))


def _pairs(level_df: DataFrame) -> DataFrame:
    """Build the next level by pairing adjacent IDs. If the count is odd, the last ID is paired with null."""
    is_left = F.col("position") % 2 == 0
    left, right = (F.max(F.when(side, F.col("name"))) for side in (is_left, ~is_left))
    parent_cols = F.shiftright("position", 1).alias("position"), F.shiftright(
        F.col("width") + 1, 1
    ).alias("width")
    return level_df.groupBy("doc", *parent_cols).agg(
        F.struct(left.alias("left"), right.alias("right")).alias("value")
    )


def _assign_value_ids(items: DataFrame, sample: DataFrame) -> DataFrame:
    """Replace each `value` with its integer ID, in the `name` column.

    Values that are frequent in `sample` would skew their buckets. These hot values are ranked separately and get
    negative IDs, which are broadcast; their rows have `value` set to null and are spread across all buckets.
    """
    scaled_rank = (
        F.dense_rank().over(Window.partitionBy("bucket").orderBy("value")).cast("long")
        * _NUM_BUCKETS
    )
    value_id = scaled_rank + F.col("bucket")
    counts = sample.groupBy("value").count()
    total = counts.select(F.sum("count")).scalar()
    hot_values = counts.filter(
        (F.col("count") > 1) & (F.col("count") * _HOT_VALUE_ONE_IN > total)
    )
    hot_value_ids = project(
        hot_values.withColumn("bucket", _bucket("value")),
        "value",
        frequent_name=-value_id,
    )

    is_rare = F.isnull("frequent_name")
    bucket = F.when(is_rare, _bucket("value")).otherwise(_bucket("doc", "position"))
    joined = items.join(F.broadcast(hot_value_ids), "value", "left")
    bucketed = joined.withColumns(
        {"bucket": bucket, "value": F.when(is_rare, F.col("value"))}
    )
    return project(
        bucketed,
        *items.drop("value").columns,
        name=F.coalesce("frequent_name", value_id),
    )


def _is_sampled(doc: Column) -> Column:
    return F.xxhash64(doc) % _SAMPLE_ONE_IN == 0


def _bucket(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(_NUM_BUCKETS))
