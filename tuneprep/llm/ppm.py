"""Language model scoring with prediction by partial matching (Cleary and Witten, 1984; escape method C, Moffat, 1990).

Each byte is predicted from the longest context in which it occurred during training. Every longer context seen in
training adds an escape cost, and the bytes it would have predicted are excluded from the shorter contexts.

The context trie is a DataFrame with one row per edge, so it does not have to fit on one machine. An edge is packed
into one integer: the context bytes followed by the symbol. Dropping the last byte gives its source node, and dropping
the first byte follows the suffix link. Spark resolves escapes and exclusions once per distinct edge, one depth at a
time. A document's code length is then a sum over its bytes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    log10,
    octet_length,
    shiftright,
    struct,
    when,
)

from tuneprep.functions.batches import Ragged
from tuneprep.llm.tallies import MAX_FREQUENT_ITEMS, ItemValues, count_items, sum_values
from tuneprep.llm.texts import Coded, concat_ranges, split_words, utf8_bytes
from tuneprep.runtime import spread, stage

ORDER = 4
MAX_ORDER = 6
ALPHABET = 256

# This byte never occurs in valid UTF-8. It pads the initial context and serves as the end-of-text symbol.
BOUNDARY = 0xFF

# Words are never empty, so the empty string is safe to use as the end-of-text token.
END_WORD = ""


def extract_byte_edges(texts: pa.Array, order: int) -> Coded:
    """Return a trie edge for each byte and end-of-text symbol, with the preceding ``order`` bytes as context."""
    text_bytes = utf8_bytes(texts)
    padded = np.insert(
        text_bytes.values, np.repeat(text_bytes.bounds, order + 1), BOUNDARY
    )
    edges = np.zeros(len(padded) - order, np.int64)
    for offset in range(order + 1):
        edges <<= 8
        edges |= padded[offset : offset + len(edges)]
    starts = text_bytes.bounds[:-1] + np.arange(len(text_bytes)) * (order + 1) + 1
    return Coded.of(
        pa.array(edges[concat_ranges(starts, text_bytes.lengths + 1)]),
        text_bytes.lengths + 1,
    )


def split_words_with_end_token(texts: pa.Array) -> Coded:
    words = split_words(texts)
    codes = np.insert(words.codes.values, words.codes.bounds[1:], len(words.keys))
    keys = pa.concat_arrays([words.keys, pa.array([END_WORD])])
    return Coded(Ragged(codes, words.codes.lengths + 1), keys)


def with_edge_probabilities(edges: DataFrame, order: int) -> DataFrame:
    """Add ``probability`` to the edge counts at depth ``order``, including edges unseen in training (``learnt`` = 0).

    A context's symbols are a subset of its suffix's symbols, so an escape excludes exactly the symbols of the
    context it escapes from. Each depth therefore needs only a few statistics from its edges' suffix links.
    """
    counts_by_depth = [edges]
    for depth in range(order, 0, -1):
        suffixes = counts_by_depth[-1].groupBy(
            (col("item") % ALPHABET**depth).alias("item")
        )
        counts_by_depth.append(suffixes.agg(F.sum("learnt").alias("learnt")))

    resolved = None
    for depth, counts in enumerate(reversed(counts_by_depth)):
        if resolved is None:
            linked = counts.withColumn(
                "link",
                _build_link_struct(lit(0), lit(0), lit(0), lit(1 / ALPHABET), lit(0.0)),
            )
        else:
            link = _build_link_struct(
                "learnt", "total", "symbols", "probability", "after_escape"
            ).alias("link")
            suffix_links = resolved.select(col("item").alias("suffix"), link)
            linked = counts.withColumn("suffix", col("item") % ALPHABET**depth).join(
                suffix_links, "suffix"
            )
        resolved = _resolve_probabilities(linked, depth)
    return resolved.select(*edges.columns, "probability")


def _build_link_struct(*values: Column | str) -> Column:
    return struct(*values).cast(
        "struct<learnt long, total long, symbols long, probability double, below double>"
    )


def _resolve_probabilities(edges: DataFrame, depth: int) -> DataFrame:
    """Add each edge's ``probability`` when coding starts at its node, and ``after_escape`` given an escape from it."""
    node_window = Window.partitionBy(shiftright("item", 8))
    seen_in_training = col("learnt") > 0
    with_stats = edges.withColumns(
        {
            "total": F.sum("learnt").over(node_window),
            "symbols": count_if(seen_in_training).over(node_window),
            "excluded": F.sum(
                when(seen_in_training, col("link.learnt")).otherwise(0)
            ).over(node_window),
        }
    )
    suffix_weight = "if(link.learnt > 0, link.learnt, link.symbols * link.below)"
    remaining_weight = "link.total - excluded + link.symbols"
    after_escape = (
        f"try_divide({suffix_weight}, {remaining_weight})"
        if depth
        else f"1 / ({ALPHABET} - symbols)"
    )
    probability = """CASE WHEN learnt > 0 THEN learnt / (total + symbols)
                          WHEN total > 0 THEN symbols / (total + symbols) * after_escape
                          ELSE link.probability END"""
    return with_stats.withColumn("after_escape", expr(after_escape)).withColumn(
        "probability", expr(probability)
    )


def score_documents(
    docs: DataFrame,
    train_filter: Column,
    order: int = ORDER,
    fold_case: bool = True,
    id: str = "doc_id",
    text: str = "text",
    head_items: int = MAX_FREQUENT_ITEMS,
) -> DataFrame:
    """Train on the rows matching ``train_filter`` and score all rows. To train on another corpus, union it in first.

    Each output row has ``id``, ``learnt_from``, ``score`` (the log10 probability of the text's UTF-8 bytes and
    end-of-text symbol) and ``bits_per_byte`` (the code length per symbol). ``base_score`` is a unigram baseline: the
    log10 probability, with add-one smoothing, of the text's ``n_tokens`` tokens (its words and the end token), of
    which ``n_known`` occur among the ``train_tokens``. With ``fold_case``, both models lowercase ASCII letters.

    Null text is treated as empty, so only its end-of-text symbol is scored. Texts are never truncated. Without
    training data, all symbols are equally likely. Duplicate rows each count and get the same scores, null ids are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}, got {order}")
    texts = spread(
        docs.select(id, text, coalesce(train_filter, lit(False))).toDF(
            "id", "text", "learn"
        ),
        "id",
    )

    def extract_edges(batch: pa.Array) -> Coded:
        return extract_byte_edges(pc.ascii_lower(batch) if fold_case else batch, order)

    def extract_words(batch: pa.Array) -> Coded:
        return split_words_with_end_token(pc.ascii_lower(batch) if fold_case else batch)

    edges = with_edge_probabilities(
        stage(count_items(texts, extract_edges, "long"), "trie"), order
    )
    edge_scores = stage(
        edges.selectExpr("item", "seen", "log10(probability) AS score"), "code"
    )

    word_counts = stage(count_items(texts, extract_words, "string"), "words")
    n_train_tokens, vocab_size = word_counts.selectExpr(
        "coalesce(sum(learnt), 0)", "count_if(learnt > 0)"
    ).first()
    unigrams = word_counts.withColumns(
        {
            "n_tokens": lit(1).cast("long"),
            "n_known": (col("learnt") > 0).cast("long"),
            "base_score": log10(
                (col("learnt") + 1) / (n_train_tokens + vocab_size + 1)
            ),
        }
    )

    sources = [
        ItemValues(extract_words, unigrams, ["n_tokens", "n_known", "base_score"]),
        ItemValues(extract_edges, edge_scores, ["score"]),
    ]
    with_lengths = texts.withColumn(
        "n_symbols", coalesce(octet_length("text"), lit(0)) + 1
    )
    return sum_values(with_lengths, sources, head_items).select(
        col("id").alias(id),
        col("learn").alias("learnt_from"),
        "n_tokens",
        "n_known",
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        (col("score") / col("n_symbols") / -math.log10(2)).alias("bits_per_byte"),
    )
