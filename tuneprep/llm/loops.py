"""Detect and collapse periodic runs of words, such as text generation loops or repeated scraped templates.

A *run* is a maximal repetition: a span of words that cannot be extended without breaking its smallest period. Runs
are found in one pass by dynamic programming over the diagonals of the text's self-comparison matrix. Only diagonals
that match at the current word are tracked: each earlier occurrence of the word extends the match at its lag, and a
diagonal with enough matches is emitted as soon as it ends.

Checking every earlier occurrence would take quadratic time. However, a run with a long period contains a repetition
that ends at a multiple of the next power of two. Distant occurrences are therefore checked only at those positions,
and their match count is backfilled by scanning backward. This still finds every run, regardless of its period.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    expr,
    regexp_replace,
    sha2,
    trim,
)

from tuneprep.functions.batches import make_struct_array
from tuneprep.llm.tables import add_fields
from tuneprep.llm.texts import map_texts, split_words

# Lags of up to this many words are checked at every position.
NEAR_LAGS = 32

_WHITESPACE = r"[\x20\x09-\x0D]+"
_WORD = re.compile(r"([^\x20\x09-\x0D]+)")
_RUNS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("start", "length", "period"), pa.int64()))
)


class Run(NamedTuple):
    start: int
    length: int
    period: int


@dataclass(frozen=True)
class RepetitionConfig:
    """Detection thresholds: a run must have at least ``min_words`` words and span at least ``min_repeats`` periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError(f"min_repeats must be at least 3, got {self.min_repeats}")

    def runs(self, codes: np.ndarray) -> Iterator[Run]:
        """Yield the runs in a sequence of non-negative word codes, each as soon as the following word is read."""
        words = [*codes.tolist(), -1]
        packed = codes.astype(np.int32).tobytes()
        extra_periods = min(self.min_repeats - 2, 2)
        matches: dict[int, int] = {}
        last_seen: dict[int, int] = {}
        prev_occurrence: list[int] = []
        for pos, word in enumerate(words):
            if matches:
                extended = {
                    lag: count + 1
                    for lag, count in matches.items()
                    if words[pos - lag] == word
                }
                if len(extended) < len(matches):
                    yield from self._ended(matches, extended, pos)
                matches = extended

            prev_pos = last_seen.get(word, -1)
            last_seen[word] = pos
            prev_occurrence.append(prev_pos)
            if prev_pos < 0:
                continue
            window_start = max(
                pos - max(2 * (pos & -pos) // extra_periods, NEAR_LAGS), 0
            )
            while prev_pos >= window_start:
                lag = pos - prev_pos
                if lag <= NEAR_LAGS:
                    matches.setdefault(lag, 1)
                elif _is_new_period(lag, matches) and _is_repeat(packed, pos + 1, lag):
                    matches[lag] = _count_backward_matches(words, pos, lag)
                prev_pos = prev_occurrence[prev_pos]

    def _ended(
        self, matches: dict[int, int], extended: dict[int, int], end: int
    ) -> list[Run]:
        """Return qualifying runs that stop before ``end``, omitting multiples of a period, which have the same span."""
        periods: dict[int, int] = {}
        for lag, count in matches.items():
            length = count + lag
            if (
                length >= self.min_repeats * lag
                and length >= self.min_words
                and lag not in extended
            ):
                periods[length] = min(lag, periods.get(length, lag))
        return [Run(end - length, length, period) for length, period in periods.items()]


DEFAULT_REPETITION_CONFIG = RepetitionConfig()


def find_runs(
    docs: DataFrame,
    config: RepetitionConfig = DEFAULT_REPETITION_CONFIG,
    text: str = "text",
) -> DataFrame:
    """Add each text's ``runs``, sorted by ``start`` and ``period``, and its ``collapsed`` text, without a shuffle.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Runs may overlap or be nested.
    Collapsing removes every word after the first period of any run, along with the whitespace before that word;
    the rest of the text is unchanged.

    Null texts are treated as empty and have no runs. There is no limit on text length or period. Duplicate rows get
    the same result, empty input gives empty output, and only existing ``runs`` and ``collapsed`` columns are replaced.
    """

    def periodic_runs(texts: pa.Array) -> pa.Array:
        text_runs = [
            sorted(config.runs(codes), key=_run_sort_key)
            for codes in split_words(texts).codes
        ]
        collapsed = [
            _collapse_runs(raw, runs) if runs else raw
            for raw, runs in zip(texts.to_pylist(), text_runs)
        ]
        return make_struct_array(
            runs=pa.array(text_runs, _RUNS_TYPE),
            collapsed=pa.array(collapsed, pa.string()),
        )

    schema = (
        "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
    return add_fields(docs, map_texts(periodic_runs, docs[text], schema))


def summarize_runs(runs_df: DataFrame, id: str = "doc_id") -> DataFrame:
    """Summarize each ``find_runs`` row with its run count, most repeated run, and digests for comparing results.

    The most repeated run has the highest length-to-period ratio, with ties going to the smallest start, then period.
    Its four columns are null if there are no runs. One digest covers a ``start,length,period`` line per run, and the
    other covers the words of the collapsed text joined by single spaces.
    """
    best_run_expr = "if(run.length * best.period > best.length * run.period, run, best)"
    lines_expr = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n')"
    return runs_df.select(
        runs_df[id],
        array_size("runs").cast("long").alias("n_runs"),
        expr(f"aggregate(runs, get(runs, 0), (best, run) -> {best_run_expr})").alias(
            "strongest"
        ),
        sha2(array_join(expr(lines_expr), ""), 256).alias("runs_sha256"),
        sha2(trim(regexp_replace("collapsed", _WHITESPACE, " ")), 256).alias(
            "collapsed_sha256"
        ),
    ).select(
        id,
        "n_runs",
        "strongest.*",
        expr("1000 * strongest.length div strongest.period AS exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )


def _run_sort_key(run: Run) -> tuple[int, int]:
    return run.start, run.period


def _is_new_period(lag: int, matches: dict[int, int]) -> bool:
    """Return False if the last ``lag`` words are whole repeats of a tracked period, making this lag redundant."""
    return not any(
        lag % period == 0 and count + period >= lag for period, count in matches.items()
    )


def _is_repeat(packed: bytes, end: int, lag: int) -> bool:
    """Return whether the ``lag`` words before ``end`` equal the preceding ``lag``, stopping at the first mismatch."""
    return end >= 2 * lag and packed.startswith(
        memoryview(packed)[4 * (end - lag) : 4 * end], 4 * (end - 2 * lag)
    )


def _count_backward_matches(words: list[int], pos: int, lag: int) -> int:
    """Count consecutive words ending at ``pos`` that match those ``lag`` earlier, assuming the last ``lag`` do."""
    cursor = pos - lag
    while cursor >= lag and words[cursor] == words[cursor - lag]:
        cursor -= 1
    return pos - cursor


def _collapse_runs(text: str, runs: list[Run]) -> str:
    separators_and_words = _WORD.split(text)
    keep_mask = np.ones(len(separators_and_words), bool)
    for start, length, period in runs:
        keep_mask[2 * (start + period) : 2 * (start + length)] = False
    return "".join(compress(separators_and_words, keep_mask.tolist()))
