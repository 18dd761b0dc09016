"""Merkle manifest for a dataset: one root digest that commits to every row, plus a short inclusion proof per row.

All digests are SHA-256, encoded and concatenated as lowercase hex. A row's *leaf* is the digest of its fields, each
encoded as `-` if null and otherwise as its UTF-8 length, a colon and its value. Within a group, such as a source,
leaves are sorted by `doc_id`. Each run of `arity` sibling nodes (the last may be shorter, even a single node) is hashed
into a parent until one node remains: the group's *subroot*. The subroots, sorted by group, are combined in the same way
to produce the *root*.

Each level uses one window. A node's siblings are lag and lead columns at fixed offsets, masked by its slot and the run
length, and the first child in a run computes the parent digest. Each window partition holds one run, regardless of
group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestrata.llm.staging import releasing_shuffles, stage, with_cumulative_offset
from carestrata.operators.lookup import lookup_join, salted_lookup_join
from carestrata.operators.shape import project, union_all
from carestrata.storage.scratch import scratch_scope, create_scratch_warehouse
from carestrata.storage.warehouse import Warehouse

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 16

# `size` is the node count at that level of the tree. `tree` is '+' followed by the group value, or '' for null.
_NODE_SCHEMA = "tree string, position long, size long, digest string"
_LEAVES = "leaves"
_SUBROOTS = "subroots"
_SHAPE = "_shape"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Compute a row's digest. Fields are length-prefixed so that their boundaries are unambiguous."""

    def encode_field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
            F.lit("-"),
        )

    return _digest(*map(encode_field, fields))


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof, which holds the `before` and `after` siblings for each level."""
    return F.aggregate(
        proof, leaf, lambda node, step: _digest(step["before"], node, step["after"])
    )


def build_manifest(
    docs: DataFrame,
    store: Warehouse | None = None,
    fields: Sequence[str] = FIELDS,
    group: str = "source",
    arity: int = ARITY,
) -> Manifest:
    """Hash `docs` and write every tree level to `store`, which defaults to scratch space.

    Groups are sorted bytewise as strings. The null group and null IDs sort first, and ties on ID are broken by leaf
    digest; duplicate rows each get a leaf. Null and empty values hash differently, and each text is hashed once,
    without truncation. Columns outside `fields` are ignored. An empty table has no root.
    """
    if arity < 2:
        raise ValueError("A run must have room for two nodes.")
    spark = docs.sparkSession
    store = store or create_scratch_warehouse(spark)
    # Clear the metadata first and write it last, so that a partially written manifest cannot be opened.
    (store.root / _SHAPE).write_note([])
    with scratch_scope(spark), releasing_shuffles(spark):
        tree_key = F.coalesce(
            F.concat(F.lit("+"), F.col(group).cast("string")), F.lit("")
        )
        leaves = stage(
            project(docs, "doc_id", tree=tree_key, digest=leaf_digest(fields))
        )
        subroots, lower_levels = _build_tree_levels(
            store, _LEAVES, _with_positions(leaves, "doc_id", "digest"), arity
        )
        groups = project(subroots, "digest", child_tree="tree", tree=F.lit(""))
        _, upper_levels = _build_tree_levels(
            store, _SUBROOTS, _with_positions(groups, "child_tree"), arity
        )
    (store.root / _SHAPE).write_note(
        [
            list(fields),
            arity,
            lower_levels,
            upper_levels,
            docs.schema["doc_id"].dataType.simpleString(),
        ]
    )
    return Manifest(store)


class Manifest:
    """Reader for a manifest written by `build_manifest`. Does not require the original texts."""

    def __init__(self, store: Warehouse):
        metadata = (store.root / _SHAPE).read_note()
        if not metadata:
            raise FileNotFoundError(f"{store.root.path} holds no complete manifest.")
        self._store = store
        (
            self.fields,
            self.arity,
            self._lower_levels,
            self._upper_levels,
            self._id_type,
        ) = metadata

    def root(self) -> str | None:
        root_row = self._level(_SUBROOTS, self._upper_levels).first()
        return root_row and root_row["digest"]

    def subroots(self) -> DataFrame:
        """Return the `subroot` of each `group`. Compare these across releases to find which groups changed."""
        return project(
            self._level(_SUBROOTS, 0),
            group=_parse_tree_group("child_tree"),
            subroot="digest",
        )

    def proofs(self) -> DataFrame:
        """Return `doc_id`, `leaf`, `subroot`, `root` and `proof` for each row the manifest was built from."""
        return project(
            self._proven_leaves(),
            "doc_id",
            leaf="digest",
            subroot="subroot",
            root="root",
            proof="proof",
        )

    def verify(self, docs: DataFrame, proof: Column | None = None) -> DataFrame:
        """Verify each row of `docs` by recomputing the root from its leaf digest and the manifest's proof for its ID.

        Returns the columns of `proofs` plus `folded_root` and `verified`. If several entries share an ID, the first
        with a matching leaf is used, falling back to the first overall. A row whose ID has no entry gets null digests
        and fails verification. Duplicate rows get the same result, and other columns are ignored.

        Args:
            proof: Expression over the `proof` column to include in the output. Omitted by default; a full proof takes
                a kilobyte per level.
        """
        input_leaves = stage(
            project(
                docs,
                doc_id=F.col("doc_id").cast(self._id_type),
                shown=leaf_digest(self.fields),
            )
        )
        matches = self._entries_for(input_leaves.distinct())
        entries = self._proven_leaves().drop("doc_id")
        # A range predicate instead of equality keeps `position` out of the join key, so wide proofs are never shuffled.
        same_position = F.col("position").between(
            F.col("entry.position"), F.col("entry.position")
        )
        same_run = F.expr(
            f"entry.tree = tree AND entry.position div {self.arity} = run"
        )
        proof_cols = {} if proof is None else {"proof": proof}
        recomputed = project(
            matches.join(entries, same_run & same_position),
            "shown",
            leaf="digest",
            subroot="subroot",
            root="root",
            **proof_cols,
            folded_root=compute_root_from_proof("shown", "proof"),
        )
        results = salted_lookup_join(input_leaves, recomputed, ["shown"]).drop("shown")
        return results.withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        )

    def missing_from(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `leaf` for entries with no matching row in `docs`. Proofs cannot detect missing rows."""
        digests = project(docs, digest=leaf_digest(self.fields)).distinct()
        return project(
            lookup_join(self._level(_LEAVES, 0), digests, ["digest"], "left_anti"),
            "doc_id",
            leaf="digest",
        )

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return `group`, `doc_id` and `change` for each document 'added', 'removed' or 'altered' since `previous`.

        Neither release's texts are needed, and groups with an unchanged subroot are skipped. A document that moved
        between groups is reported as removed from one and added to the other. Rows that share an ID, including null,
        count as one document, which is altered if any row or the row count differs.
        """
        if self.fields != previous.fields:
            raise ValueError(
                "The manifests cover different fields, so their leaves cannot be compared."
            )

        def union_sides(base: str) -> DataFrame:
            sides = (self, 1), (previous, -1)
            return union_all(
                *(
                    manifest._level(base, 0).withColumn("side", F.lit(side))
                    for manifest, side in sides
                )
            )

        unmatched = (
            union_sides(_SUBROOTS)
            .groupBy("child_tree", "digest")
            .count()
            .filter("count = 1")
        )
        leaves = lookup_join(
            union_sides(_LEAVES),
            stage(project(unmatched, tree="child_tree").distinct()),
            ["tree"],
            "left_semi",
        )
        leaf_counts = leaves.groupBy("tree", "doc_id", "digest").agg(
            F.expr("count_if(side > 0) AS now"), F.expr("count_if(side < 0) AS was")
        )
        change_type = F.expr(
            """CASE WHEN sum(was) = 0 THEN 'added' WHEN sum(now) = 0 THEN 'removed'
            WHEN bool_or(now != was) THEN 'altered' END AS change"""
        )
        changed = (
            leaf_counts.groupBy("tree", "doc_id")
            .agg(change_type)
            .filter("change IS NOT NULL")
        )
        return project(
            changed, group=_parse_tree_group("tree"), doc_id="doc_id", change="change"
        )

    def _level(self, base: str, height: int) -> DataFrame:
        extra_fields = (
            ""
            if height
            else (
                f", doc_id {self._id_type}"
                if base == _LEAVES
                else ", child_tree string"
            )
        )
        return self._store.spark.read.schema(_NODE_SCHEMA + extra_fields).parquet(
            (self._store.root / _level_table_name(base, height)).path
        )

    def _entries_for(self, input_leaves: DataFrame) -> DataFrame:
        leaves = self._level(_LEAVES, 0)
        first_entry = F.min(F.struct("tree", "position"))
        by_digest = leaves.groupBy(F.col("digest").alias("shown")).agg(
            first_entry.alias("equal")
        )
        by_doc_id = leaves.groupBy("doc_id").agg(first_entry.alias("named"))
        matched = lookup_join(
            lookup_join(input_leaves, by_digest, ["shown"]),
            by_doc_id,
            ["doc_id"],
            nulls_match=True,
        )
        return project(matched, "shown", entry=F.coalesce("equal", "named"))

    def _proven_leaves(self) -> DataFrame:
        """Return the leaves with their proofs, built top-down so each level joins only to its much smaller parent."""
        empty_proof = F.array().cast("array<struct<before string, after string>>")
        root = self._level(_SUBROOTS, self._upper_levels).withColumns(
            {"root": F.col("digest"), "proof": empty_proof}
        )
        groups = self._descend(root, _SUBROOTS, self._upper_levels, "root")
        subroot_proofs = project(
            groups, "root", "proof", tree="child_tree", subroot="digest"
        )
        subroots = self._level(_LEAVES, self._lower_levels).join(subroot_proofs, "tree")
        return self._descend(subroots, _LEAVES, self._lower_levels, "subroot", "root")

    def _descend(
        self, roots: DataFrame, base: str, num_levels: int, *inherited_cols: str
    ) -> DataFrame:
        with_proofs = roots.withColumn("run", F.col("position"))
        for height in reversed(range(num_levels)):
            parents = project(
                with_proofs, "tree", "proof", *inherited_cols, run="position"
            )
            nodes = _with_siblings(self._level(base, height), self.arity).join(
                parents, ["tree", "run"]
            )
            extended_proof = F.concat(F.array(F.struct("before", "after")), "proof")
            with_proofs = nodes.withColumn(
                "proof",
                F.when(F.col("size") > 1, extended_proof).otherwise(F.col("proof")),
            )
        return with_proofs


def _digest(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts), 256)


def _parse_tree_group(tree_col: str) -> Column:
    return F.when(F.col(tree_col) != "", F.substr(tree_col, F.lit(2)))


def _level_table_name(base: str, height: int) -> str:
    return f"{base}_level_{height}" if height else base


def _with_positions(nodes: DataFrame, *order_by: str) -> DataFrame:
    with_offsets = with_cumulative_offset(nodes, order_by, F.lit(1), per=["tree"])
    return with_offsets.withColumnsRenamed({"offset": "position", "total": "size"})


def _build_tree_levels(
    store: Warehouse, base: str, nodes: DataFrame, arity: int
) -> tuple[DataFrame, int]:
    """Write levels until each tree has a single root. Return the roots and the number of levels above the base."""
    nodes, height = store.overwrite(base, nodes), 0
    max_size = nodes.agg(F.max("size")).first()[0] or 0
    while arity**height < max_size:
        height += 1
        nodes = store.overwrite(
            _level_table_name(base, height), _build_parent_level(nodes, arity)
        )
    return nodes, height


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add each node's `run` and the concatenated sibling digests `before` and `after` it in that run."""
    run_window = Window.partitionBy("tree", "run").orderBy("position")
    slot = F.col("position") % arity
    run_size = F.least(F.lit(arity), F.col("size") - F.col("run") * arity)
    before = (
        F.when(slot >= offset, F.lag("digest", offset).over(run_window))
        for offset in range(arity - 1, 0, -1)
    )
    after = (
        F.when(slot + offset < run_size, F.lead("digest", offset).over(run_window))
        for offset in range(1, arity)
    )
    siblings = {"before": F.concat_ws("", *before), "after": F.concat_ws("", *after)}
    return nodes.withColumn("run", F.expr(f"position div {arity}")).withColumns(
        siblings
    )


def _build_parent_level(nodes: DataFrame, arity: int) -> DataFrame:
    """Hash each run into its parent node. Trees already reduced to a single node pass through unchanged."""
    return project(
        _with_siblings(nodes, arity).filter(F.col("position") % arity == 0),
        "tree",
        position="run",
        size=F.expr(f"(size + {arity - 1}) div {arity}"),
        digest=F.when(F.col("size") > 1, _digest("digest", "after")).otherwise(
            F.col("digest")
        ),
    )
