"""Distributed depth-first ordering of a forest, without traversing any tree in a single task.

The Euler tour of a tree enters and exits every node once. Each step's predecessor can be derived from the
node's parent, sibling or child alone. Pointer jumping then computes a prefix sum of the entry steps (Tarjan
and Vishkin, 1985). Most pointers target a nearby node and are resolved within a record batch. The rest
need a number of joins that is at most logarithmic in the size of the largest tree.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.llm.words import find_sorted
from tallyhawk.operators.ordering import with_row_numbers
from tallyhawk.sources.frames import union_all
from tallyhawk.sources.workspace import checkpoint, checkpoint_with_metrics


def depth_first_positions(nodes: DataFrame, block_size: int = 4096) -> DataFrame:
    """Return ``tree``, ``node`` and 1-based preorder ``position`` for rows of ``tree``, ``node`` and ``parent``.

    Node ids must be positive, and children are visited in id order. Each tree has one root, whose parent is
    null. Each block of ``block_size`` consecutive nodes goes to one partition; this does not affect the result.
    """
    # A node's entry step uses the node id, and its exit step uses the negated id.
    ranked = checkpoint(
        with_row_numbers(checkpoint(nodes), ["node"], "birth", by=["tree", "parent"])
    )
    prev_sibling = ranked.selectExpr(
        "tree", "parent", "birth + 1 AS birth", "node AS elder"
    )
    last_child = ranked.groupBy("tree", F.col("parent").alias("node")).agg(
        F.max("node").alias("youngest")
    )
    linked = ranked.join(prev_sibling, ["tree", "parent", "birth"], "left").join(
        last_child, ["tree", "node"], "left"
    )
    entry_step = "named_struct('step', node, 'previous', coalesce(-elder, parent), 'entries', 1L)"
    exit_step = "named_struct('step', -node, 'previous', coalesce(-youngest, node), 'entries', 0L)"
    steps = _jump_within_batches(
        linked.selectExpr("tree", f"inline(array({entry_step}, {exit_step}))"),
        block_size,
    )

    resolved = []
    while True:
        steps, metrics = checkpoint_with_metrics(
            steps, waiting=F.count_if(F.expr("step > 0 AND previous IS NOT NULL"))
        )
        all_steps = union_all([*resolved, steps])
        if not metrics["waiting"]:
            return all_steps.filter("step > 0").selectExpr(
                "tree", "step AS node", "entries AS position"
            )
        resolved.append(steps.filter("previous IS NULL"))
        predecessors = all_steps.selectExpr(
            "tree", "step AS previous", "previous AS further", "entries AS before"
        )
        joined = steps.filter("previous IS NOT NULL").join(
            predecessors, ["tree", "previous"]
        )
        steps = joined.selectExpr(
            "tree", "step", "further AS previous", "entries + before AS entries"
        )


def _jump_within_batches(steps: DataFrame, block_size: int) -> DataFrame:
    """Follow each pointer until it leaves its record batch. Jumps are valid regardless of batch boundaries."""

    def jump(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            entries = batch["entries"].to_numpy()
            sort_order = np.argsort(keys)
            in_batch, sorted_idx = find_sorted(
                keys[sort_order], batch["previous_key"].to_numpy()
            )
            in_batch &= batch["previous"].is_valid().to_numpy(zero_copy_only=False)
            target = sort_order[sorted_idx]
            earliest = np.arange(len(keys))
            while in_batch.any():
                entries = entries + in_batch * entries[target]
                earliest = np.where(in_batch, earliest[target], earliest)
                in_batch = in_batch & in_batch[target]
                target = target[target]
            updated_cols = {
                "previous": batch["previous"].take(earliest),
                "entries": entries,
            }
            yield pa.record_batch(
                {"tree": batch["tree"], "step": batch["step"], **updated_cols}
            )

    blocks = steps.repartition("tree", F.expr(f"abs(step) div {block_size}"))
    key_cols = {
        "key": F.xxhash64("tree", "step"),
        "previous_key": F.xxhash64("tree", "previous"),
    }
    return (
        blocks.sortWithinPartitions("tree", F.abs("step"))
        .withColumns(key_cols)
        .mapInArrow(jump, steps.schema)
    )
