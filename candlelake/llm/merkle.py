"""Build a Merkle manifest for a dataset: one root hash, and an inclusion proof (`witness`) for each row.

Nodes are appended in order to an incremental tree that buffers only its incomplete sibling groups. A new node's proof
starts with its left siblings and is extended as each right sibling is completed. Tasks do this for aligned blocks of
leaves. The block roots are appended the same way one tier up, recursively, and the proof a root gets there extends the
proofs of all nodes below it. Proofs are therefore shuffled per block, never per row.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructType

from candlelake.operators.ordering import with_global_row_number
from candlelake.operators.skew import unique_column_name
from candlelake.workspace import broadcast_if_small, write_and_reload

FANOUT = 8
BLOCK_LEVELS = 4
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODE_SCHEMA = "tree string, position long, size long, digest string"
_PROOF_SCHEMA = ArrayType(StructType().add("before", "string").add("after", "string"))


def leaf_digest(fields: Sequence[Column | str] = DOCUMENT_FIELDS) -> Column:
    """Return the hex SHA-256 of the fields cast to strings, each encoded as `<byte length>:<value>`, or `-` if null."""
    texts = (
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    encoded = (
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    )
    return sha2(concat(*encoded), 256)


def with_merkle_proofs(
    leaves: DataFrame,
    group: str,
    order: str,
    fanout: int = FANOUT,
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """Add the group's `subroot`, the overall `root` and an inclusion proof `witness` to rows with a `leaf` digest.

    Each group's leaves are sorted ascending by `order`. Every `fanout` consecutive nodes, including a final partial
    set, are replaced by the SHA-256 of their hex digests until only the subroot remains. The subroots, sorted bytewise
    by group cast to string, are combined into the root the same way. A proof has one step per level: the concatenated
    digests of the siblings `before` and `after` the node. No task holds more than `fanout ** block_levels` rows at once.

    The null group sorts first. Nulls in `order` sort last, and ties are broken by leaf; duplicate rows become adjacent
    leaves. A null leaf is treated as an empty string. Other columns pass through unless an output column overwrites
    them. They are also shuffled, so drop text columns first to keep the cost independent of text length. Empty input
    produces empty output.
    """
    builder = _TieredTreeBuilder(fanout, block_levels)
    nodes = leaves.select(
        coalesce(concat(lit("+"), col(group).cast("string")), lit("")).alias("tree"),
        struct(isnull(order).alias("is_last"), col(order).alias("value")).alias("rank"),
        coalesce("leaf", lit("")).alias("digest"),
        struct("*").alias("row"),
    )

    def build_subroot_proofs(subroots: DataFrame) -> DataFrame:
        subroot_nodes = subroots.selectExpr(
            "'' AS tree", "tree AS rank", "digest", "tree AS row"
        )
        return builder.witness(subroot_nodes, _init_root_proofs).selectExpr(
            "row AS tree",
            "0L AS position",
            "witness",
            "array_prepend(tops, digest) AS tops",
        )

    proof_col = unique_column_name(leaves, "proof")
    nodes_with_proofs = builder.witness(
        write_and_reload(nodes, "leaves"), build_subroot_proofs
    )
    rows = nodes_with_proofs.select("row.*", struct("tops", "witness").alias(proof_col))
    roots = col(proof_col)["tops"]
    return rows.withColumns(
        {"subroot": roots[0], "root": roots[1], "witness": col(proof_col)["witness"]}
    ).drop(proof_col)


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "witness"
) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only if the row is unchanged."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column | str = "witness") -> Column:
    """Return the SHA-256 of all sibling digests in a proof, ordered bottom-up and left to right."""
    return sha2(
        concat_ws(
            "", transform(proof, lambda step: concat(step["before"], step["after"]))
        ),
        256,
    )


class IncrementalMerkleTree:
    """A fixed-height Merkle tree built by appending leaves.

    Each node has an id and one proof step, `before` and `after`, shared by all leaves below it.
    """

    def __init__(self, fanout: int, levels: int):
        self.before: list[str] = []
        self.after: list[str] = []
        self._fanout, self._levels = fanout, levels
        self._parents: list[int] = []
        self._leaves: list[int] = []
        self._open_runs: list[list[int]] = [[] for _ in range(levels + 1)]
        self._open_digests = [""] * (levels + 1)

    def append(self, digest: str) -> None:
        """Add the next leaf."""
        self._leaves.append(self._attach(digest, 0))

    def close(self) -> str:
        """Finalise any incomplete sibling groups and return the root digest."""
        for level in range(self._levels):
            if self._open_runs[level]:
                self._complete(level)
        return self._open_digests[-1]

    def paths(self) -> np.ndarray:
        """Return, for each leaf, the ids of the nodes whose steps form its proof. The tree must be closed."""
        paths = np.empty((len(self._leaves), self._levels), np.int64)
        parents = np.array(self._parents)
        for level in range(self._levels):
            paths[:, level] = parents[paths[:, level - 1]] if level else self._leaves
        return paths

    def _attach(self, digest: str, level: int) -> int:
        node_id = len(self.before)
        siblings = self._open_runs[level]
        for sibling in siblings:
            self.after[sibling] += digest
        self.before.append(self._open_digests[level])
        self.after.append("")
        self._parents.append(-1)
        siblings.append(node_id)
        self._open_digests[level] += digest
        if len(siblings) == self._fanout:
            self._complete(level)
        return node_id

    def _complete(self, level: int) -> None:
        parent = self._attach(
            hashlib.sha256(self._open_digests[level].encode()).hexdigest(), level + 1
        )
        for child in self._open_runs[level]:
            self._parents[child] = parent
        self._open_runs[level], self._open_digests[level] = [], ""


# Adds to each tree root its own proof (`witness`) and the root digests along that proof's path (`tops`).
_UpperTreeBuilder = Callable[[DataFrame], DataFrame]


def _init_root_proofs(roots: DataFrame) -> DataFrame:
    return roots.withColumns(
        {"witness": array().cast(_PROOF_SCHEMA), "tops": array("digest")}
    )


@dataclass(frozen=True)
class _TieredTreeBuilder:
    """Builds one tree for each value of `tree`, in tiers of `levels` levels."""

    fanout: int
    levels: int

    def witness(
        self, nodes: DataFrame, build_upper_tree: _UpperTreeBuilder
    ) -> DataFrame:
        """Assign node positions by `rank` and `digest`, and add proofs (`witness`) and root digests (`tops`)."""
        numbered = with_global_row_number(nodes, ["tree", "rank", "digest"], "number")
        tree_stats = broadcast_if_small(
            numbered.groupBy("tree").agg(
                F.min("number").alias("first"), count("*").alias("size")
            )
        )
        positioned = numbered.join(tree_stats, "tree").selectExpr(
            "tree", "number - first AS position", "size", "digest", "row"
        )
        return self._climb(
            positioned, tree_stats.agg(F.max("size")).first()[0] or 0, build_upper_tree
        )

    def _climb(
        self, nodes: DataFrame, max_tree_size: int, build_upper_tree: _UpperTreeBuilder
    ) -> DataFrame:
        block_size = self.fanout**self.levels
        blocks = nodes.withColumn("block", expr(f"position div {block_size}")).groupBy(
            "tree", "block"
        )
        roots = write_and_reload(
            blocks.applyInArrow(lambda block: self._root(block), _NODE_SCHEMA), "roots"
        )
        upper_tier = (
            build_upper_tree(roots)
            if max_tree_size <= block_size
            else self._climb(roots, -(-max_tree_size // block_size), build_upper_tree)
        )
        root_proofs = upper_tier.selectExpr(
            "tree AS owner", "position AS child", "witness", "tops"
        ).groupBy("owner", "child")
        schema = (
            StructType(list(nodes.schema))
            .add("witness", _PROOF_SCHEMA)
            .add("tops", ArrayType(StringType()))
        )
        return blocks.cogroup(root_proofs).applyInArrow(
            lambda block, root_proof: self._witnessed(block, root_proof), schema
        )

    def _grown(self, block: pa.Table) -> tuple[IncrementalMerkleTree, str]:
        """Build a block's tree and root digest. Partial blocks have full height unless the whole tree is shorter."""
        tree_size = block["size"][0].as_py()
        tree = IncrementalMerkleTree(
            self.fanout,
            sum(self.fanout**level < tree_size for level in range(self.levels)),
        )
        for digest in block["digest"].to_pylist():
            tree.append(digest)
        return tree, tree.close()

    def _root(self, block: pa.Table) -> pa.Table:
        block = block.select(["tree", "position", "size", "digest"]).sort_by("position")
        first_node = block.slice(0, 1).to_pylist()[0]
        block_size = self.fanout**self.levels
        root = {
            "position": first_node["position"] // block_size,
            "size": -(-first_node["size"] // block_size),
        }
        return pa.Table.from_pylist(
            [first_node | root | {"digest": self._grown(block)[1]}]
        )

    def _witnessed(self, block: pa.Table, root_proof: pa.Table) -> pa.Table:
        block, n_rows = block.drop_columns("block").sort_by("position"), len(block)
        tree, _ = self._grown(block)
        step_type = to_arrow_type(_PROOF_SCHEMA).value_type
        local_steps = pa.StructArray.from_arrays(
            [tree.before, tree.after], fields=list(step_type)
        )
        upper_steps = root_proof["witness"][0].values.cast(step_type)
        paths = np.hstack(
            [
                tree.paths(),
                np.tile(len(local_steps) + np.arange(len(upper_steps)), (n_rows, 1)),
            ]
        )
        offsets = pa.array(np.arange(n_rows + 1) * paths.shape[1], pa.int32())
        proofs = pa.ListArray.from_arrays(
            offsets, pa.concat_arrays([local_steps, upper_steps]).take(paths.ravel())
        )
        return block.append_column("witness", proofs).append_column(
            "tops", root_proof["tops"].take(np.zeros(n_rows, int))
        )
