"""Build the next version of a dataset by merging its existing pairs with accepted pairs from incoming files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tuneprep.operators.leakage import SPLIT_PRECEDENCE, compute_pair_digests
from tuneprep.operators.lines import OK, validate_lines
from tuneprep.operators.merging import (
    ACCEPTED_VERDICTS,
    classify_incoming_pairs,
    with_next_ids,
)
from tuneprep.operators.relational import union_all
from tuneprep.runtime import stage
from tuneprep.sources.store import Store, Table

# ``line_id`` is null for pre-existing pairs.
MERGED_PAIRS = Table(
    "pairs",
    "example_id long, line_id long, instruction string, output string, split string",
    partition_by=["split"],
)
LINE_VERDICTS = Table("verdicts", "line_id long, split string, verdict string")


def classify_lines(
    pairs: DataFrame,
    lines: DataFrame,
    precedence: Sequence[str] = SPLIT_PRECEDENCE,
    turkish: bool = True,
) -> DataFrame:
    """Return each distinct line's ``split`` and ``verdict``, from ``classify_incoming_pairs`` or failed validation."""
    return _classify_parsed_lines(pairs, _parsed(lines), precedence, turkish)


def merge_lines(
    pairs: DataFrame,
    lines: DataFrame,
    store: Store,
    precedence: Sequence[str] = SPLIT_PRECEDENCE,
    turkish: bool = True,
) -> None:
    """Overwrite ``MERGED_PAIRS`` with ``pairs`` plus the accepted lines, and ``LINE_VERDICTS`` with the new verdicts.

    The merge introduces no new question leakage across splits, and merging the same lines again adds nothing.
    ``pairs`` may be the store's own table: that version stays readable until the next one is committed.
    """
    parsed = _parsed(lines)
    with store.commit(replace=True) as commit:
        commit.write(
            LINE_VERDICTS, _classify_parsed_lines(pairs, parsed, precedence, turkish)
        )
        accepted_ids = (
            commit.written(LINE_VERDICTS)
            .where(col("verdict").isin(*ACCEPTED_VERDICTS))
            .select("line_id")
        )
        new_pairs = parsed.join(
            with_next_ids(accepted_ids, pairs, "line_id"), "line_id"
        )
        commit.write(
            MERGED_PAIRS,
            union_all(
                [
                    pairs.select("example_id", "split", "instruction", "output"),
                    new_pairs,
                ]
            ),
        )


def _parsed(lines: DataFrame) -> DataFrame:
    deduplicated = lines.select("line_id", "file_path", "line").dropDuplicates(
        ["line_id"]
    )
    return stage(
        validate_lines(deduplicated).select(
            "line_id", "split", "status", "instruction", "output"
        ),
        "lines",
    )


def _classify_parsed_lines(
    pairs: DataFrame, parsed: DataFrame, precedence: Sequence[str], turkish: bool
) -> DataFrame:
    is_valid = col("status") == OK
    incoming = compute_pair_digests(
        parsed.where(is_valid).withColumnRenamed("line_id", "example_id"), turkish
    )
    classified = classify_incoming_pairs(
        compute_pair_digests(pairs, turkish), incoming, precedence
    )
    return classified.union(
        parsed.where(~is_valid).select("line_id", "split", "status")
    ).toDF(*LINE_VERDICTS.columns)
