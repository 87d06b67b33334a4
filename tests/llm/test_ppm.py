"""Tests PPM scores against a reference model that traverses its trie byte by byte."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import collect_rows, read_table_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tuneprep.llm import plans
from tuneprep.llm.ppm import score_documents


def to_lowercase_bytes(text):
    return (text or "").encode().lower()


def tokens(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", to_lowercase_bytes(text)), None]


class ReferencePpmModel:
    """PPM using escape method C with full exclusion, plus a baseline word model with add-one smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.trie = defaultdict(Counter)
        self.words = Counter(token for text in texts for token in tokens(text))
        for window, count in Counter(
            window for text in texts for window in self.windows(text)
        ).items():
            for start in range(order + 1):
                self.trie[window[start:-1]][window[-1]] += count

    def windows(self, text):
        padded = b"\xff" * self.order + to_lowercase_bytes(text) + b"\xff"
        return [
            padded[pos : pos + self.order + 1]
            for pos in range(len(padded) - self.order)
        ]

    def probability(self, window):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.trie.get(window[start:-1]):
                total = sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                ) + len(counts)
                if window[-1] in counts:
                    return escape_prob * counts[window[-1]] / total
                escape_prob *= len(counts) / total
                excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    def scores(self, text):
        counts = [self.words[token] for token in tokens(text)]
        train_tokens = self.words.total()
        base_score = math.fsum(
            math.log10((count + 1) / (train_tokens + len(self.words) + 1))
            for count in counts
        )
        score = math.fsum(
            count * math.log10(self.probability(w))
            for w, count in Counter(self.windows(text)).items()
        )
        metrics = len(counts), sum(map(bool, counts)), train_tokens, base_score, score
        return dict(
            zip(("n_tokens", "n_known", "train_tokens", "base_score", "score"), metrics)
        )


def assert_scores_match(reference, scored_rows, input_rows):
    text_by_id = dict(input_rows)
    assert Counter(row["doc_id"] for row in scored_rows) == Counter(
        doc_id for doc_id, _ in input_rows
    )
    for row in scored_rows:
        expected = reference.scores(text_by_id[row["doc_id"]])
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-9
        )


def test_reference_probabilities_sum_to_one():
    reference = ReferencePpmModel(["abracadabra", "abba"], 3)
    for context in (b"abr", b"xbr", b"xxx", b"\xff\xffa"):
        assert sum(
            reference.probability(context + bytes([symbol])) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "head_items"), [(0, 10**5), (2, 0), (6, 40)])
def test_scores_match_reference_across_orders_and_head_sizes(spark, order, head_items):
    rng = random.Random(order)
    texts = [
        "".join(rng.choices("aabB  é\n" + "xyz🙂" * (n % 7 == 0), k=rng.randrange(60)))
        for n in range(80)
    ]
    rows = [*enumerate(texts), (7, texts[7]), (80, "long" * 20), (None, "ab ba")]
    scored_df = score_documents(
        documents(spark, rows), col("doc_id") % 7 != 0, order, head_items=head_items
    )
    assert_scores_match(
        ReferencePpmModel(
            [text for doc_id, text in rows if doc_id and doc_id % 7], order
        ),
        collect_rows(scored_df),
        rows,
    )


def test_edge_case_rows(odd_docs):
    scored_rows = collect_rows(score_documents(odd_docs, col("doc_id") != 4))
    assert_scores_match(
        ReferencePpmModel([text for doc_id, text in EDGE_CASE_ROWS if doc_id != 4], 4),
        scored_rows,
        EDGE_CASE_ROWS,
    )


def test_untrained_model_scores_eight_bits_per_byte(spark, no_docs):
    (row,) = score_documents(documents(spark, ["aé a"]), lit(False), order=1).collect()
    assert (row.bits_per_byte, row.base_score, row.n_known) == pytest.approx((8, 0, 0))
    assert score_documents(no_docs, lit(True), order=1).collect() == []
    with pytest.raises(ValueError, match="order"):
        score_documents(no_docs, lit(True), order=7)


def test_held_out_sample_documents(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    held_out = [row for row in rows if zlib.crc32(b"%d" % row[0]) % 7 == 2]
    scored_rows = collect_rows(plans.compute_language_model_scores(spark, sample_dir))
    assert len(scored_rows) == len(rows)
    scored_rows = [row for row in scored_rows if row["held_out"]]
    assert_scores_match(
        ReferencePpmModel([text for _, text in set(rows) - set(held_out)], 4),
        scored_rows,
        held_out,
    )
    assert sum(row["bits_per_byte"] for row in scored_rows) / len(scored_rows) < 3
