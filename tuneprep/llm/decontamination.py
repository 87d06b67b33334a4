"""Detect benchmark items in documents using size-partitioned MinHash containment search, entirely in the JVM.

Jaccard similarity cannot detect a 15-word item in a 20,000-word document, so the search uses containment: the
fraction of the item's shingles that occur in the document. As in LSH Ensemble (Zhu et al., 2016), the indexed sets are
partitioned by size and each partition is tuned for its upper bound.

1. Indexed sets are partitioned by shingle count, rounded up to a power of two. A partition's bottom-k MinHash sketch
   is slightly longer than the number of shingles a match may be missing, so there are no false negatives.
2. A document's sketch uses the same permutation and contains its hashes up to the largest value indexed for any
   partition whose sets could fit in the document. It grows with the document, as containment requires.
3. The fraction of a set's sketch found in a document estimates containment. Pairs that can still meet the threshold
   become candidates, and only their documents are shingled again to count the shared shingles exactly.

An item's sketch contains only its rare shingles. If its common shingles, such as those of a question template, are
enough for a match, they are indexed as a separate set, deduplicated across items. A document that contains such a set
is expanded only to the items it actually matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_zip,
    broadcast,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    lower,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tuneprep.functions.sql import aliased_exprs
from tuneprep.llm.tables import (
    MAX_BROADCAST_IDS,
    select_keyed_texts,
    filter_by_ids,
    without_texts,
)
from tuneprep.operators.relational import join_skewed_aggregate
from tuneprep.runtime import spread, stage
from tuneprep.settings import require_positive

# Unicode blocks for scripts without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Chinese characters.
UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"

# Words are lowercased runs of letters and digits, so matching ignores punctuation and formatting. In an
# unspaced script, each character is a word.
WORD_PATTERN = (
    rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_SCRIPT_RANGES}]]+|[\p{{L}}\p{{M}}\p{{N}}]"
)

SHINGLE_WIDTH = 5
MIN_CONTAINMENT = 0.8

# Minimum number of shared sketch values, so that a single common phrase does not produce a candidate.
MIN_SKETCH_HITS = 3

# Shingles in more items than this are common. Indexing one would pair all those items with every document containing it.
MAX_RARE_SHINGLE_FREQUENCY = 8


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = MIN_CONTAINMENT,
    width: int = SHINGLE_WIDTH,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each pair of document ``id`` and ``item_id`` whose ``containment`` is at or above ``threshold``.

    ``items`` has ``item_id`` and ``text`` columns. ``n_shared`` counts how many of the item's ``n_shingles`` distinct
    shingles occur anywhere in the document, which is never truncated. An item with fewer than ``width`` words is a
    single shingle and must match exactly. Null texts and texts without words match nothing.

    Documents that share an ID are searched separately and the best match is reported. Items that share an ID are
    treated as one. Rows with a null ID are dropped, other columns are ignored, and empty input returns no rows.
    """
    matches = _find_matches(
        select_keyed_texts(docs, id, text), items, threshold, width
    ).where("key.id IS NOT NULL")
    best_matches = matches.groupBy(
        col("key.id").alias(id), "item_id", "n_shingles"
    ).agg(F.max("n_shared").alias("n_shared"))
    return best_matches.select(
        id,
        "item_id",
        "n_shared",
        "n_shingles",
        expr("n_shared / n_shingles AS containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = MIN_CONTAINMENT,
    width: int = SHINGLE_WIDTH,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, as defined by ``find_contamination``, preserving all columns.

    Each text is searched separately, even if its ID is null or shared with other texts.
    """
    matches = _find_matches(select_keyed_texts(docs, id, text), items, threshold, width)
    return without_texts(
        docs, id, text, stage(matches.select("key").distinct(), "leaked")
    )


def _find_matches(
    keyed_texts: DataFrame, items: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return ``key``, ``item_id``, ``n_shingles`` and ``n_shared`` for each match between a text and an indexed set."""
    require_positive(width=width)
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must lie in (0, 1], got {threshold}")
    indexed_sets = stage(
        _build_indexed_sets(_build_item_sets(items, width), threshold), "benchmark"
    )
    sketches = stage(_with_sketches(indexed_sets), "sketches")
    agg_exprs = aliased_exprs(
        least_size="min(needed)",
        cutoff="max(array_max(sketch))",
        entries="sum(size(sketch))",
        widths="flatten(collect_set(widths))",
    )
    partition_stats = sketches.groupBy("partition").agg(*agg_exprs).collect()
    widths = sorted(
        {shingle_width for stats in partition_stats for shingle_width in stats.widths}
    ) or [width]

    texts = spread(keyed_texts.dropna(), "key")
    candidates = stage(
        _find_candidates(
            _explode_shingles(texts, widths).drop("shingle"), sketches, partition_stats
        ),
        "candidates",
    )
    candidate_texts = filter_by_ids(texts, "key", candidates.select("key").distinct())
    candidate_sets = filter_by_ids(
        sketches, "set_id", candidates.select("set_id").distinct()
    )
    doc_shingles = filter_by_ids(
        _explode_shingles(candidate_texts, widths),
        "hash",
        candidate_sets.select(explode("shingles.hash")),
    )
    overlap_counts = (
        candidates.join(sketches, "set_id")
        .select("key", "set_id", "needed", explode("shingles.shingle").alias("shingle"))
        .join(doc_shingles.hint("merge"), ["key", "shingle"], "left_semi")
        .groupBy("key", "set_id", "needed")
        .agg(count("*").alias("n_shared"))
    )
    matches = (
        overlap_counts.where("n_shared >= needed")
        .drop("needed")
        .join(indexed_sets, "set_id")
        .where("n_shared >= needed")
    )
    return matches.select("key", "item_id", "n_shingles", "n_shared")


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0).alias("words")


def _explode_shingles(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode texts into one row per ``shingle``, with its ``hash`` and the text's ``key`` and ``size``.

    ``widths`` must be ascending. ``size`` is an upper bound on the number of rows per text. Word positions beyond the
    shingle's width or the end of the text are null.
    """
    offsets = [str(offset) for offset in range(widths[-1])]
    tokenized = texts.select("key", _words()).withColumn(
        "starts", greatest(F.size("words") - (widths[0] - 1), lit(0))
    )
    shifted_words = (
        F.slice("words", int(offset) + 1, col("starts")).alias(offset)
        for offset in offsets
    )
    shingles = tokenized.select(
        "key",
        (col("starts") * len(widths)).alias("size"),
        inline(arrays_zip(*shifted_words)),
    )
    if len(widths) > 1:
        masked_words = {
            offset: when(col("width") > int(offset), col(offset)) for offset in offsets
        }
        shingles = shingles.withColumn("width", explode(lit(list(widths)))).withColumns(
            masked_words
        )
    return shingles.select(
        "key",
        "size",
        xxhash64(*offsets).alias("hash"),
        concat_ws(" ", *offsets).alias("shingle"),
    )


def _build_item_sets(items: DataFrame, width: int) -> DataFrame:
    """Split each item's distinct shingles into ``rare``, sorted by hash, and ``common``, by ascending frequency."""
    windows = f"transform(sequence(1, greatest(size(words) - {width - 1}, 1)), start -> slice(words, start, {width}))"
    tokenized = (
        items.select("item_id", "text")
        .dropna()
        .select("item_id", _words())
        .where("size(words) > 0")
    )
    shingles = (
        tokenized.selectExpr("item_id", f"explode({windows}) AS own")
        .distinct()
        .select(
            "item_id",
            xxhash64(*(get("own", offset) for offset in range(width))).alias("hash"),
            array_join("own", " ").alias("shingle"),
            F.size("own").alias("width"),
        )
    )
    frequencies = shingles.groupBy("hash").agg(
        greatest(count("*"), lit(MAX_RARE_SHINGLE_FREQUENCY)).alias("holders")
    )
    entry = struct("holders", "hash", "shingle", "width")
    is_rare = col("holders") == MAX_RARE_SHINGLE_FREQUENCY
    rare, common = (
        sort_array(collect_list(when(condition, entry)))
        for condition in (is_rare, ~is_rare)
    )
    per_item = join_skewed_aggregate(shingles, frequencies, "hash").groupBy("item_id")
    return per_item.agg(
        rare.alias("rare"), common.alias("common"), count("*").alias("n_shingles")
    )


def _build_indexed_sets(item_sets: DataFrame, threshold: float) -> DataFrame:
    """Return one row per item and set of ``shingles`` that is large enough to reach the ``needed`` overlap.

    The item's full set covers documents that contain any of its rare shingles, and its common subset covers the rest.
    A sketch may use only the first ``n_usable`` shingles of its set.
    """
    rounded_up = ceil(col("n_shingles") * threshold)
    min_overlap = when(
        (rounded_up - 1) / col("n_shingles") >= threshold, rounded_up - 1
    ).otherwise(rounded_up)
    full_set = "struct(rare || common AS shingles, size(rare) AS n_usable)"
    common_set = "struct(common AS shingles, size(common) AS n_usable)"
    return (
        item_sets.select(
            "item_id",
            "n_shingles",
            min_overlap.alias("needed"),
            expr(f"inline(array({full_set}, {common_set}))"),
        )
        .where("n_usable > 0 AND size(shingles) >= needed")
        .withColumn("set_id", xxhash64("shingles.shingle"))
    )


def _with_sketches(indexed_sets: DataFrame) -> DataFrame:
    """Deduplicate the sets and add each one's size ``partition``, ``sketch`` and the ``min_hits`` a match requires."""
    distinct_sets = indexed_sets.groupBy("set_id", "shingles", "n_usable").agg(
        F.min("needed").alias("needed")
    )
    size = F.size("shingles")
    max_missing = F.size("shingles") - col("needed")
    upper_bound = F.pow(2, ceil(log2(size))).cast("long")
    sketch_length = least(
        ceil(max_missing * upper_bound / size) + MIN_SKETCH_HITS, "n_usable"
    ).cast("int")
    return distinct_sets.withColumns(
        {
            "partition": upper_bound,
            "sketch": F.slice("shingles.hash", 1, sketch_length),
            "min_hits": sketch_length - max_missing,
            "widths": sort_array(array_distinct("shingles.width")),
        }
    )


def _find_candidates(
    doc_hashes: DataFrame, sketches: DataFrame, partition_stats: Sequence[Row]
) -> DataFrame:
    """Return (text, set) pairs where the text is missing no more of the set's sketch values than a match allows."""
    cutoff = lit(None).cast("long")
    for stats in partition_stats:
        cutoff = greatest(cutoff, when(col("size") >= stats.least_size, stats.cutoff))

    index = sketches.select(
        "set_id", "min_hits", posexplode("sketch").alias("rank", "hash")
    )
    if sum(stats.entries for stats in partition_stats) <= MAX_BROADCAST_IDS:
        index = broadcast(index)
    return (
        doc_hashes.where(col("hash") <= cutoff)
        .join(index, "hash")
        .groupBy("key", "set_id", "min_hits")
        .agg(count_distinct("rank").alias("hits"))
        .where("hits >= min_hits")
        .select("key", "set_id")
    )
