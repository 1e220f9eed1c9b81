"""Iterative model fitting for all groups at once."""

import json
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.operators.blocks import (
    join_lookup_to_blocks,
    merge_summaries,
    summarize_blocks,
)
from panelcast.operators.skew import Lookup


def iterate_until_converged(
    blocks: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    summarize: Callable[[pa.RecordBatch, dict], np.ndarray],
    update_state: Callable[[dict, np.ndarray], tuple[dict, bool]],
    max_passes: int,
) -> Lookup:
    """Update each group's JSON ``state`` until it is ``done`` or ``max_passes`` is reached.

    Each pass sums ``summarize(batch, state)`` over the blocks of each unfinished group. Then
    ``update_state(state, total)`` returns the next state and whether the group is done. States are
    checkpointed after every pass, so losing an executor costs at most the current pass.
    """

    def summarize_block(batch: pa.RecordBatch, context: dict) -> np.ndarray:
        return summarize(batch, json.loads(context["state"]))

    def update_group(total: np.ndarray, group: dict) -> Iterable[dict]:
        state, done = update_state(json.loads(group["state"]), total)
        yield {"next_state": json.dumps(state), "done": done}

    current = Lookup.of(states.selectExpr(*keys, "state", "false AS done"))
    for _ in range(max_passes):
        unfinished = current.where("NOT done")
        if unfinished.table.isEmpty():
            break
        partials = summarize_blocks(
            join_lookup_to_blocks(unfinished, blocks, keys),
            [*keys, "state"],
            summarize_block,
        )
        updated = merge_summaries(
            partials, [*keys, "state"], update_group, "next_state string, done boolean"
        )
        next_states = current.table.where("done").union(
            updated.select(*keys, "next_state", "done")
        )
        current = Lookup.of(next_states)
    return current
