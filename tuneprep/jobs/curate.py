"""Build a training set without leakage, harmful pairs or truncated answers, and report each pair's outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from tuneprep.functions.sql import aliased_exprs
from tuneprep.jobs.prepare import INCOMPLETE_PAIRS, TEST_PAIRS, write_uncut_set
from tuneprep.models.tokenizers import Tokenizer
from tuneprep.operators.dataset import select_complete_pairs
from tuneprep.operators.relational import union_all
from tuneprep.runtime import broadcast_if_small, stage
from tuneprep.settings import (
    DEFAULT_TEMPLATE,
    MAX_LENGTH,
    SEED,
    SPLITS,
    SYSTEM_PROMPT,
    TEST,
    ChatTemplate,
)
from tuneprep.sources.sinks import TRAINING_SET
from tuneprep.sources.store import Store
from tuneprep.sources.tables import SCHEMAS, require_columns


def curate_training_set(
    pairs: DataFrame,
    rejected: DataFrame,
    tokenizer: Tokenizer,
    store: Store,
    system_prompt: str = SYSTEM_PROMPT,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    max_length: int = MAX_LENGTH,
    seed: int = SEED,
) -> None:
    """Overwrite the store's training set with untruncated packs and test pairs, excluding ``rejected`` pairs.

    ``rejected`` has ``example_id`` and ``reason`` columns, from ``curation.find_rejected_examples`` or manual review.
    If a pair has several reasons, the alphabetically first is used; unknown ids are ignored. Every pair goes to exactly
    one output: the packs, ``TEST_PAIRS`` or, with its reason, ``INCOMPLETE_PAIRS``. These are committed atomically
    with the chat format, so an adapter can be trained and tested from this one folder.
    """
    require_columns(pairs, SCHEMAS["qa_pairs"], "the table of pairs")
    has_unknown_split = ~coalesce(col("split").isin(*SPLITS), lit(False))
    invalid_pairs = pairs.where(has_unknown_split).selectExpr(
        "example_id", "'unknown_split' AS reason"
    )
    first_reason = expr("coalesce(min(reason), 'rejected') AS reason")
    exclusions = stage(
        union_all([rejected, invalid_pairs]).groupBy("example_id").agg(first_reason),
        "rejected",
    )
    with store.commit(replace=True, note=tokenizer.fingerprint) as commit:
        test_pairs = select_complete_pairs(pairs, TEST).join(
            broadcast_if_small(exclusions), "example_id", "left_anti"
        )
        commit.write(TEST_PAIRS, test_pairs.hint("rebalance"))
        write_uncut_set(
            pairs,
            tokenizer,
            commit,
            system_prompt,
            template,
            max_length,
            seed,
            exclusions,
        )


def read_pair_outcomes(store: Store) -> DataFrame:
    """Return each pair in a curated set with its outcome (``fate``), and its packed ``n_pieces`` and ``n_tokens``.

    The outcome is ``whole``, ``cut``, ``held_out`` or the reason the pair was excluded. It is derived from the output
    tables without reading their text or token columns.
    """
    chunks = store.read(TRAINING_SET).selectExpr(
        "split", "inline(arrays_zip(example_ids, seq_lengths))"
    )
    packed = chunks.groupBy(col("example_ids").alias("example_id"), "split").agg(
        *aliased_exprs(
            fate="if(count(*) = 1, 'whole', 'cut')",
            n_pieces="count(*)",
            n_tokens="sum(seq_lengths)",
        )
    )
    test_pairs = store.read(TEST_PAIRS).selectExpr(
        "example_id", "split", "'held_out' AS fate"
    )
    excluded = store.read(INCOMPLETE_PAIRS).selectExpr(
        "example_id", "split", "reason AS fate"
    )
    return union_all([packed, test_pairs, excluded]).fillna(0, ["n_pieces", "n_tokens"])
