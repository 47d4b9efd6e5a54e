"""Publish a dataset's Merkle manifest to files and audit copies of the dataset against it.

Matching roots prove that a copy is intact. Otherwise the subroots identify the groups that differ,
and only those groups' leaves are compared. Document text is never shuffled.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.merkle import FIELDS, Manifest, build_manifest
from starsift.operators.skew import join_skewed
from starsift.sources import files
from starsift.sources.scratch import materialize

MANIFEST_RECORD = "manifest.json"


@dataclass(frozen=True)
class ManifestConfig:
    """The ``build_manifest`` arguments that determine the root. ``order_by`` is the record key."""

    fields: Sequence[str] = FIELDS
    group_by: str = "lang"
    order_by: str = "doc_id"
    fanout: int = 2

    def build(self, docs: DataFrame) -> Manifest:
        """Build the manifest for ``docs`` using this config."""
        return build_manifest(docs, keep=[self.order_by], **asdict(self))


@dataclass(frozen=True)
class AuditResult:
    """The audited copy's ``root``, whether it matches the published root, and the changed records."""

    root: str | None
    intact: bool
    changes: DataFrame


def publish_manifest(
    docs: DataFrame, folder: str, config: ManifestConfig = ManifestConfig()
) -> Manifest:
    """Write the ``entries`` and ``subroots`` tables, then a metadata file with the root and config.

    Nothing is overwritten, and the manifest is readable only once fully written. Edge cases are
    handled as in ``build_manifest``, so empty input produces empty tables and no root.
    """
    spark = docs.sparkSession
    metadata_path = files.join_path(folder, MANIFEST_RECORD)
    if files.exists(spark, metadata_path):
        raise FileExistsError(f"{folder} already holds a manifest")
    manifest = config.build(docs)
    manifest.entries.write.parquet(files.join_path(folder, "entries"))
    manifest.subroots.write.parquet(files.join_path(folder, "subroots"))
    files.create_json(
        spark, metadata_path, {"root": manifest.root, "recipe": asdict(config)}
    )
    return read_manifest(spark, folder)[0]


def read_manifest(spark: SparkSession, folder: str) -> tuple[Manifest, ManifestConfig]:
    """Read a published manifest and the config used to build it."""
    metadata = files.read_json(spark, files.join_path(folder, MANIFEST_RECORD))
    tables = (
        spark.read.parquet(files.join_path(folder, name))
        for name in ("subroots", "entries")
    )
    return Manifest(metadata["root"], *tables), ManifestConfig(**metadata["recipe"])


def audit_dataset(docs: DataFrame, folder: str) -> AuditResult:
    """Validate ``docs`` against the manifest in ``folder``, with one full scan of the text.

    Row order, partitioning and columns not in the config (whatever their names) have no effect.
    If the folder itself may have been tampered with, compare ``root`` with a trusted root.
    """
    published, config = read_manifest(docs.sparkSession, folder)
    actual = config.build(docs)
    changes = find_changed_records(published, actual, config.order_by)
    return AuditResult(actual.root, actual.root == published.root, changes)


def find_changed_records(
    old: Manifest, new: Manifest, key: str = "doc_id"
) -> DataFrame:
    """Return each ``key`` whose records differ between two manifests that include that column.

    ``n_removed`` and ``n_added`` count the key's records found only in ``old`` or only in ``new``.
    ``change`` is 'removed', 'added' or, if both apply, 'altered'. Null is a regular key, and
    duplicate rows count individually. If one manifest is empty, every record is reported as changed.
    """

    def union_with_sign(
        old_df: DataFrame, new_df: DataFrame, *columns: str
    ) -> DataFrame:
        return old_df.select(*columns, F.lit(-1)).union(
            new_df.select(*columns, F.lit(1))
        )

    def get_nonzero_deltas(signed_df: DataFrame, *group_cols: str) -> DataFrame:
        return (
            signed_df.groupBy(*group_cols).agg(F.sum("n").alias("n")).filter("n != 0")
        )

    subroots = union_with_sign(old.subroots, new.subroots, "subroot").toDF(
        "subroot", "n"
    )
    changed_subroots = materialize(
        get_nonzero_deltas(subroots, "subroot").select("subroot")
    )
    leaves = union_with_sign(old.entries, new.entries, key, "leaf", "subroot")
    leaves = leaves.toDF("key", "leaf", "subroot", "n")
    candidate_leaves = join_skewed(
        leaves, changed_subroots, "subroot", ["leaf"], "left_semi"
    )
    change_expr = "IF(n_added = 0, 'removed', IF(n_removed = 0, 'added', 'altered'))"
    return (
        get_nonzero_deltas(candidate_leaves, "key", "leaf")
        .groupBy("key")
        .agg(
            F.expr("sum(greatest(-n, 0)) AS n_removed"),
            F.expr("sum(greatest(n, 0)) AS n_added"),
        )
        .select(
            F.col("key").alias(key),
            F.expr(change_expr).alias("change"),
            "n_removed",
            "n_added",
        )
    )
