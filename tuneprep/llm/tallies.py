"""Count the items in a corpus, such as words, and sum per-item values for each document.

Neither step shuffles one row per occurrence. Counts are pre-aggregated within each task. For the sums, a bounded
number of the most frequent items is broadcast and looked up map-side. Only the remaining rare items are joined to
the full table, so the vocabulary can be any size and the join has no hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    inline,
    lit,
    log2,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
)

from tuneprep.functions.batches import Ragged, fill_null_strings, make_struct_array
from tuneprep.llm.texts import Coded, map_texts, text_slices
from tuneprep.runtime import broadcast_model, stage

Itemizer = Callable[[pa.Array], Coded]

# Maximum number and byte length of the items broadcast to every worker; under 100 MB in total.
MAX_FREQUENT_ITEMS = 500_000
FREQUENT_ITEM_BYTES = 32

# A task merges its partial counts once they exceed this many rows, and flushes them if over half remain.
MERGE_ROWS = 2_000_000


@dataclass(frozen=True)
class ItemValues:
    """A function that splits texts into items, and a lookup table of ``item``, its ``seen`` count and ``values``."""

    itemize: Itemizer
    table: DataFrame
    values: Sequence[str]


def count_items(texts: DataFrame, itemize: Itemizer, item_type: str) -> DataFrame:
    """Count each ``item`` in ``text``, across all rows (``seen``) and across rows flagged ``learn`` (``learnt``)."""

    def merge_counts(partials: list[pa.Table]) -> pa.Table:
        by_item = pa.concat_tables(partials).group_by("item", use_threads=False)
        sums = by_item.aggregate([("seen", "sum"), ("learnt", "sum")])
        return sums.select(["item", "seen_sum", "learnt_sum"]).rename_columns(
            ["item", "seen", "learnt"]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials: list[pa.Table] = []
        for batch in batches:
            column = fill_null_strings(batch["text"])
            learn = np.asarray(batch["learn"])
            for chunk in text_slices(column):
                items = itemize(column[chunk])
                codes = items.codes
                seen = np.bincount(codes.values, minlength=len(items.keys))
                learnt = np.bincount(
                    codes.values[np.repeat(learn[chunk], codes.lengths)],
                    minlength=len(seen),
                )
                keys = (
                    items.keys.cast(batch["text"].type)
                    if item_type == "string"
                    else items.keys
                )
                partials.append(
                    pa.table({"item": keys, "seen": seen, "learnt": learnt})
                )
                if sum(map(len, partials)) > MERGE_ROWS:
                    partials = [merge_counts(partials)]
                    if len(partials[0]) > MERGE_ROWS // 2:
                        yield from partials.pop().to_batches()
        if partials:
            yield from merge_counts(partials).to_batches()

    sanitized = texts.select(make_valid_utf8("text").alias("text"), "learn")
    counts = sanitized.mapInArrow(
        count_partition, f"item {item_type}, seen long, learnt long"
    )
    return counts.groupBy("item").agg(
        F.sum("seen").alias("seen"), F.sum("learnt").alias("learnt")
    )


def sum_values(
    texts: DataFrame,
    sources: Sequence[ItemValues],
    max_frequent: int = MAX_FREQUENT_ITEMS,
) -> DataFrame:
    """Replace ``text`` with one column per value, summed over the text's items. Every item must be in the table.

    The texts are read once for all sources. ``max_frequent`` affects only performance, never the result.
    """
    other_cols = [name for name in texts.columns if name != "text"]
    partial_cols = [
        _sum_frequent_item_values(source, max_frequent).alias(f"part_{i}")
        for i, source in enumerate(sources)
    ]
    # The row ids are stable once materialized, so they uniquely identify even duplicate rows.
    staged = stage(
        texts.select(*other_cols, *partial_cols).withColumn(
            "row_no", monotonically_increasing_id()
        ),
        "sums",
    )

    result, total_cols = staged, []
    for i, source in enumerate(sources):
        rare_sums = (
            staged.select("row_no", inline(f"part_{i}.rest"))
            .join(source.table.hint("shuffle_merge"), "item")
            .groupBy("row_no")
            .agg(
                *(F.sum(col("times") * col(name)).alias(name) for name in source.values)
            )
        )
        result = result.join(rare_sums, "row_no", "left")
        total_cols += [
            expr(f"part_{i}.{name} + coalesce({name}, 0) AS {name}")
            for name in source.values
        ]
    return result.select(*other_cols, *total_cols)


@dataclass(frozen=True)
class _FrequentItems:
    """In-memory lookup table of the most frequent items and their values."""

    table: pa.Table

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(items := self.table["item"].to_numpy(), dtype=items.dtype)

    @cached_property
    def _values(self) -> dict[str, np.ndarray]:
        """Value arrays by column, each with a trailing zero so that a missing item (index -1) contributes 0."""
        return {
            name: np.append(self.table[name].to_numpy(), 0)
            for name in self.table.column_names[1:]
        }

    def sums(self, items: Coded) -> pa.Array:
        """Return each text's sums over frequent items, plus its other items (``rest``) and their counts (``times``)."""
        indices = self._index.get_indexer(
            pd.Index(keys := np.asarray(items.keys), dtype=keys.dtype)
        )
        missing = items.codes.where((indices < 0)[items.codes.values])
        pairs, counts = np.unique(
            missing.rows << 32 | missing.values, return_counts=True
        )
        rare_items = make_struct_array(
            item=items.keys.take(pairs & 0xFFFFFFFF), times=counts
        )
        return make_struct_array(
            **{
                name: items.total(values[indices])
                for name, values in self._values.items()
            },
            rest=Ragged(rare_items, np.bincount(pairs >> 32, minlength=len(missing))),
        )


def _sum_frequent_item_values(source: ItemValues, max_frequent: int) -> Column:
    """Sum the values of each text's frequent items with a broadcast lookup, and list its remaining items.

    Frequent items are chosen from a histogram of the counts, so their number is known before they are collected.
    """
    short_items = source.table.where(
        octet_length(col("item").cast("string")) <= FREQUENT_ITEM_BYTES
    )
    binned = short_items.withColumn("level", floor(4 * log2("seen")))
    capacity, min_level = max_frequent, None
    for level, count in sorted(
        binned.groupBy("level").count().dropna().collect(), reverse=True
    ):
        if (capacity := capacity - count) < 0:
            break
        min_level = level
    frequent = binned.where(col("level") >= lit(min_level)).select(
        "item", *source.values
    )
    lookup = broadcast_model(
        frequent.sparkSession, _FrequentItems(frequent.toArrow().combine_chunks())
    )
    itemize = source.itemize

    def sum_frequent_items(texts: pa.Array) -> pa.Array:
        return lookup.value.sums(itemize(texts))

    (_, item_type), *value_types = frequent.dtypes
    sums_schema = ", ".join(f"{name} {dtype}" for name, dtype in value_types)
    return map_texts(
        sum_frequent_items,
        "text",
        f"{sums_schema}, rest array<struct<item: {item_type}, times: long>>",
    )
