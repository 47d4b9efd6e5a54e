"""Build a Merkle manifest: a root digest for a whole dataset and an inclusion proof per record.

Each tree level is computed by pivoting on the child slot. Conditional aggregates spread each
parent's children over ``fanout`` columns. Hashing their concatenation gives the parent's digest;
excluding a child's own column gives its siblings.

Several levels are pivoted per shuffle and materialized as *pages*: subtrees over a few hundred
nodes. Five tiers of pages cover a trillion records. Proofs are propagated top-down through the
pages, so the steps shared by a page's records are shuffled only once per page.

All digests are lowercase hex SHA-256 and are hashed as text. Leaves and internal nodes use the same
hash, but a leaf's input contains ``:`` or ``-``, which provides domain separation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import ColumnOrName, as_column
from starsift.llm.arrays import bind
from starsift.llm.frames import with_struct_fields
from starsift.operators.ordered import group_sum, with_window_measures, sum_before
from starsift.sources.scratch import materialize, drop_scratch_tables

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PAGE_NODES = 256
PROOF_TYPE = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle ``root`` (None if the dataset is empty) and two tables.

    * ``subroots``: one row per ``group``, with its ``n_records`` and ``subroot``.
    * ``entries``: each record's ``keep`` columns, ``leaf``, ``subroot``, ``root`` and ``proof``. The
      proof has one step per level from the leaf up: the siblings ``before`` and ``after`` the node.
    """

    root: str | None
    subroots: DataFrame
    entries: DataFrame


def leaf_hash(*fields: ColumnOrName) -> Column:
    """Hash a record, encoding each field as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""

    def encode_field(field: ColumnOrName) -> Column:
        value = as_column(field).cast("string")
        byte_length = F.octet_length(value).cast("string")
        return F.coalesce(F.concat(byte_length, F.lit(":"), value), F.lit("-"))

    return _digest(*map(encode_field, fields))


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    group_by: str = "lang",
    order_by: str = "doc_id",
    keep: Sequence[str] = ("doc_id",),
    fanout: int = 2,
    page_nodes: int = PAGE_NODES,
) -> Manifest:
    """Hash the records into one Merkle tree per group, then hash the groups' subroots into a root.

    Leaves are sorted by ``order_by`` and subroots by group, ascending with nulls first. Until one
    node remains, every ``fanout`` consecutive nodes are hashed into a parent, as is any remainder.
    The text is scanned once in full and never shuffled. ``page_nodes`` does not affect the result.

    Null and empty fields hash differently, and null forms its own group. Ties are broken by leaf
    hash, and each duplicate row gets its own entry. Empty input produces no entries. Unlisted
    columns are ignored, and a ``keep`` column with the same name as an output column is replaced.
    """
    if fanout < 2:
        raise ValueError(f"the fanout must be at least 2, not {fanout}")
    leaves = materialize(
        docs.select(
            F.struct(F.col(group_by).alias("group")).alias("tree"),
            F.col(order_by).alias("key"),
            leaf_hash(*fields).alias("node"),
            F.struct(*keep).alias("record"),
            # A unique tiebreaker lets duplicate rows be range-partitioned like any other rows.
            F.monotonically_increasing_id().alias("copy"),
        )
    )
    group_trees = _MerkleForest(leaves, ["key", "node", "copy"], fanout, page_nodes)
    drop_scratch_tables(leaves)
    subroots = group_trees.tops.selectExpr("0 AS tree", "tree AS key", "node")
    root_tree = _MerkleForest(subroots, ["key"], fanout, page_nodes)

    empty_proof = F.array().cast(PROOF_TYPE).alias("proof")
    subroot_proofs = root_tree.proofs(
        root_tree.tops.select("tree", F.col("node").alias("root"), empty_proof)
    )
    leaf_proofs = group_trees.proofs(
        subroot_proofs.selectExpr("key AS tree", "node AS subroot", "root", "proof")
    ).withColumnRenamed("node", "leaf")
    output_cols = "leaf", "subroot", "root", "proof"
    names = leaf_proofs.schema["record"].dataType.names
    passthrough_cols = (
        F.col("record")[name].alias(name)
        for name in names
        if name.lower() not in output_cols
    )
    root_row = root_tree.tops.select("node").first()
    return Manifest(
        root_row.node if root_row else None,
        group_trees.tops.selectExpr(
            "tree.group", "n_leaves AS n_records", "node AS subroot"
        ),
        leaf_proofs.select(*passthrough_cols, *output_cols),
    )


def verify_entries(
    entries: DataFrame, root: str | None, leaf: ColumnOrName = "leaf"
) -> DataFrame:
    """Add ``folded_root``, recomputed from each leaf and ``proof``, and a ``verified`` flag.

    To verify a record, pass its ``leaf_hash`` and a trusted root. A null leaf, proof or root fails
    verification. Existing columns with these two names are replaced; all others pass through.
    """

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(F.concat(step["before"], node, step["after"]), 256)

    def verify_root(computed_root: Column) -> Column:
        verified = F.coalesce(computed_root == F.lit(root), F.lit(False))
        return F.struct(computed_root.alias("folded_root"), verified.alias("verified"))

    return with_struct_fields(
        entries, bind(F.aggregate("proof", as_column(leaf), hash_parent), verify_root)
    )


def proof_digest(proof: ColumnOrName) -> Column:
    """Hash all siblings in a proof, level by level and left to right."""
    return _digest(
        F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    )


class _MerkleForest:
    """Materialized Merkle trees over the leaves' ``node`` digests, one per ``tree`` value.

    ``index`` is a node's position in its level, and ``width`` is that level's node count. A page is
    stored as its root node's row, with the lower levels' pivot rows in ``runs_0``, ``runs_1``, etc.
    """

    def __init__(
        self, leaves: DataFrame, order_by: Sequence[str], fanout: int, page_nodes: int
    ) -> None:
        self.fanout = fanout
        measures = {"index": sum_before(F.lit(1)), "width": group_sum(F.lit(1))}
        indexed_leaves = with_window_measures(leaves, ["tree"], order_by, **measures)
        nodes = materialize(indexed_leaves.withColumn("n_leaves", F.col("width")))
        n_levels = self._levels_over(nodes.agg(F.max("width")).first()[0] or 0)
        page_levels = max(1, self._levels_over(page_nodes))
        self.tiers = []
        for start in range(0, n_levels, page_levels):
            height = min(page_levels, n_levels - start)
            paged_nodes = self._with_page(nodes, height)
            pages = paged_nodes.repartition("page", "tree").withColumn(
                "n_steps", F.lit(0)
            )
            for level in range(height):
                pages = self._pivot(pages, level)
            pages = materialize(pages)
            self.tiers.append((paged_nodes, pages, height))
            nodes = pages.select("tree", "index", "width", "n_leaves", "node")
        self.tops = nodes

    def proofs(self, root_proofs: DataFrame) -> DataFrame:
        """Join each leaf to its tree's row in ``root_proofs``, prepending the leaf's proof steps."""
        shared_cols = root_proofs.drop("tree", "proof").columns
        node_proofs = self.tops.join(root_proofs, "tree")
        for nodes, pages, height in reversed(self.tiers):
            page_proofs = node_proofs.select(
                "tree", F.col("index").alias("page"), *shared_cols, "proof"
            )
            runs = pages.select("page", "tree", "n_steps", *_runs(height))
            steps = F.array(*(self._step(level, height) for level in range(height)))
            proof = F.concat(F.slice(steps, 1, F.col("n_steps")), "proof").alias(
                "proof"
            )
            joined = nodes.join(
                runs.join(page_proofs, ["page", "tree"]), ["page", "tree"]
            )
            node_proofs = joined.select(*nodes.columns, *shared_cols, proof)
        return node_proofs

    def _levels_over(self, n_nodes: int) -> int:
        return next(levels for levels in range(64) if self.fanout**levels >= n_nodes)

    def _with_page(self, nodes: DataFrame, height: int) -> DataFrame:
        return nodes.withColumn("page", F.expr(f"index DIV {self.fanout**height:d}"))

    def _pivot(self, nodes: DataFrame, level: int) -> DataFrame:
        """Compute the parent level. A tree already reduced to one node keeps its digest."""
        slot = F.col("index") % self.fanout
        child = F.struct("node", *_runs(level))
        slots = [f"slot_{k}" for k in range(self.fanout)]
        parent_index = F.expr(f"index DIV {self.fanout:d} AS index")
        pivoted = nodes.groupBy(
            parent_index, "page", "tree", "width", "n_leaves", "n_steps"
        ).agg(
            *(
                F.first(F.when(slot == k, child), True).alias(name)
                for k, name in enumerate(slots)
            )
        )
        child_digests = [F.col(name)["node"].alias(name) for name in slots]
        needs_parent = F.col("width") > 1
        descendant_runs = (
            F.concat(
                *(F.coalesce(F.col(name)[runs_col], F.array()) for name in slots)
            ).alias(runs_col)
            for runs_col in _runs(level)
        )
        return pivoted.select(
            "index",
            "page",
            "tree",
            "n_leaves",
            F.expr(f"(width - 1) DIV {self.fanout:d} + 1 AS width"),
            (F.col("n_steps") + needs_parent.cast("int")).alias("n_steps"),
            F.when(needs_parent, _digest(*child_digests))
            .otherwise(child_digests[0])
            .alias("node"),
            *descendant_runs,
            F.array(F.struct(*child_digests)).alias(f"runs_{level}"),
        )

    def _step(self, level: int, height: int) -> Column:
        """Build a proof step: the siblings of a node's ancestor at the given level of its page."""
        ancestor_index = f"index % {self.fanout**height:d} DIV {self.fanout**level:d}"
        run = F.expr(f"runs_{level}[{ancestor_index} DIV {self.fanout:d}]")
        slot = F.expr(f"{ancestor_index} % {self.fanout:d}")
        slots = range(self.fanout)
        return F.struct(
            F.concat_ws("", *(F.when(slot > k, run[f"slot_{k}"]) for k in slots)).alias(
                "before"
            ),
            F.concat_ws("", *(F.when(slot < k, run[f"slot_{k}"]) for k in slots)).alias(
                "after"
            ),
        )


def _runs(height: int) -> list[str]:
    return [f"runs_{level}" for level in range(height)]


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat_ws("", *parts), 256)
