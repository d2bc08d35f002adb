"""Verify a copy of a dataset against a Merkle manifest, trusting only the root hash.

A manifest entry is valid if its proof recomputes the root, and valid entries are deduplicated by tree position. A proof
also gives the size of every sibling group on its path. If each node splits its weight equally among its children, the
leaf weights sum to exactly the root's weight, so entries that were deleted along with their rows are detected too.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    forall,
    length,
    lit,
    struct,
    transform,
    when,
)

from candlelake.llm.merkle import compute_root_from_proof
from candlelake.workspace import write_and_reload

_DIGITS = 64


@dataclass(frozen=True)
class AuditResult:
    """The differences between a copy and the dataset that a Merkle root commits to.

    Attributes:
        findings: One row per differing `id` with `n_added`, `n_missing` and a `status`: added, missing or changed.
        n_forged: The number of manifest entries that fail verification against the root.
        covered: The fraction of the tree covered by valid entries; 1 if none was deleted.
    """

    findings: DataFrame
    n_forged: int
    covered: Fraction

    def is_intact(self) -> bool:
        """Return whether the copy contains exactly the rows that the root commits to."""
        return self.covered == 1 and self.findings.isEmpty()


def audit_against_manifest(
    leaves: DataFrame, manifest: DataFrame, root: str, id_column: str = "doc_id"
) -> AuditResult:
    """Reconcile rows that have a `leaf` digest against a manifest from `merkle.with_merkle_proofs`.

    Only ids and digests are shuffled, after partial aggregation, so long texts and skewed ids add no cost.
    Duplicate rows are counted, and rows with a null id are reported together. An entry with a null leaf or proof
    counts as forged. Other columns are ignored. For an empty copy every row is reported missing, and an empty
    manifest has zero coverage.
    """
    entries = write_and_reload(
        _verify_manifest_entries(manifest, root, id_column), "entries"
    )
    valid_entries = (
        entries.filter("is_proven")
        .groupBy("place")
        .agg(F.min(struct("id", "leaf", "parts")).alias("entry"))
    )
    valid_entries = write_and_reload(valid_entries.select("entry.*"), "proven")
    # A leaf's weight is 1 / `parts`, where `parts` is the product of its sibling group sizes. Few numbers have only
    # such small factors, so the counts are safe to collect.
    weight_counts = valid_entries.groupBy("parts").count().collect()
    coverage = sum(
        (Fraction(count, int(denominator)) for denominator, count in weight_counts),
        Fraction(),
    )

    actual_rows = leaves.select(
        col(id_column).alias("id"), "leaf", lit(1).alias("sign")
    )
    deltas = actual_rows.union(valid_entries.select("id", "leaf", lit(-1)))
    mismatches = (
        deltas.groupBy("id", "leaf").agg(F.sum("sign").alias("net")).filter("net != 0")
    )
    findings = mismatches.groupBy("id").agg(
        expr("sum(greatest(net, 0)) AS n_added"),
        expr("sum(greatest(-net, 0)) AS n_missing"),
    )
    status = expr(
        "CASE WHEN n_added = 0 THEN 'missing' WHEN n_missing = 0 THEN 'added' ELSE 'changed' END"
    )
    return AuditResult(
        findings.withColumn("status", status),
        entries.filter("NOT is_proven").count(),
        coverage,
    )


def _verify_manifest_entries(
    manifest: DataFrame, root: str, id_column: str
) -> DataFrame:
    """Flag valid entries with `is_proven`, and derive their tree position (`place`) and inverse weight (`parts`)."""

    def count_digests(digests: Column) -> Column:
        return (length(digests) / _DIGITS).cast("int")

    def is_digest_sequence(text: Column) -> Column:
        return (length(text) % _DIGITS == 0) & ~text.rlike("[^0-9a-f]")

    def multiply_by_group_size(acc: Column, step: Column) -> Column:
        return (
            acc * (count_digests(step["before"]) + 1 + count_digests(step["after"]))
        ).cast("decimal(38)")

    # Without this check, a row containing a digest could pass as an internal node and prove a leaf not in the tree.
    is_well_formed = forall(
        "witness",
        lambda step: is_digest_sequence(step["before"])
        & is_digest_sequence(step["after"]),
    )
    is_valid = (is_well_formed & (compute_root_from_proof("leaf") == root)).eqNullSafe(
        True
    )
    return manifest.select(
        col(id_column).alias("id"), "leaf", "witness", is_valid.alias("is_proven")
    ).select(
        "id",
        "leaf",
        "is_proven",
        when(
            col("is_proven"),
            transform("witness", lambda step: count_digests(step["before"])),
        ).alias("place"),
        when(
            col("is_proven"),
            aggregate("witness", lit(1).cast("decimal(38)"), multiply_by_group_size),
        ).alias("parts"),
    )
