"""Tests that packing assigns every token to exactly one piece and respects all three sequence limits."""

import os
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    session_setting,
    read_table_rows,
    task_metrics,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_text,
    with_conflicting_columns,
)
from tuneprep.llm import plans
from tuneprep.llm.packing import (
    LENGTH_POWER,
    PackingLimits,
    pack_bins_by_dot_product,
    pack_documents,
    pack_examples,
)
from tuneprep.llm.subwords import DEFAULT_VOCABULARY, CorpusTokenizer

EXAMPLE_SCHEMA = "example_id long, input_ids array<int>, labels array<int>"


def load_tokenizer_and_reference(name=DEFAULT_VOCABULARY):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    reference = Tokenizer.from_file(path)
    return (
        CorpusTokenizer(path),
        lambda text: reference.encode(text or "", add_special_tokens=False).ids,
    )


def assert_contiguous(pieces, limits=PackingLimits()):
    token_counts = defaultdict(int)
    segment_counts = Counter(piece["sequence_id"] for piece in pieces)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == token_counts[piece["sequence_id"]]
        token_counts[piece["sequence_id"]] += piece["length"]
    assert max(token_counts.values()) <= limits.tokens
    assert max(segment_counts.values()) <= limits.segments
    return sum(token_counts.values()) / len(token_counts) / limits.tokens


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    tokenizer, encode = load_tokenizer_and_reference(name)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000'.,7é—語🙂",
        " ",
        "'s",
        "the",
        "<|endoftext|>",
        "<|",
    ]

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(fragments), max_size=12).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    @example(["\n\n<|endoftext|>", "the  <|endoftext|>.\n", "the"])
    def assert_ids_match(texts):
        assert [ids.tolist() for ids in tokenizer.encode(pa.array(texts))] == list(
            map(encode, texts)
        )

    assert_ids_match()


def test_items_with_complementary_demands_share_a_bin():
    bins = pack_bins_by_dot_product(
        np.array([6, 6, 4, 4]), np.array([1, 1, 4, 4]), PackingLimits(10, 2, 5)
    )
    assert sorted(sorted(items.tolist()) for items in bins) == [[0, 2], [1, 3]]
    with pytest.raises(ValueError, match="exceeds"):
        pack_bins_by_dot_product(np.array([4]), np.array([4]), PackingLimits(10, 2, 3))


@pytest.mark.parametrize(
    "limits",
    [
        PackingLimits(1024, 64, 1024),
        PackingLimits(1024, 6, 400),
        PackingLimits(1024, 3, 1024),
    ],
    ids=str,
)
def test_bin_count_is_near_lower_bound(limits):
    rng = np.random.default_rng(1)
    tokens = rng.integers(20, 400, 1500)
    loss_tokens = (tokens * rng.choice([0.1, 0.7], len(tokens))).astype(int)
    bins = pack_bins_by_dot_product(tokens, loss_tokens, limits)
    assert sorted(bins.values) == list(range(len(tokens)))
    assert bins.like(tokens[bins.values]).sums().max() <= limits.tokens
    assert bins.like(loss_tokens[bins.values]).sums().max() <= limits.loss_tokens
    assert bins.lengths.max() <= limits.segments
    lower_bound = max(
        tokens.sum() / limits.tokens,
        len(tokens) / limits.segments,
        loss_tokens.sum() / limits.loss_tokens,
    )
    assert len(bins) <= 1.1 * lower_bound


def test_examples_within_limits_are_not_split(spark):
    rng = random.Random(1)
    limits = PackingLimits(50, 4, 20)

    def make_example(example_id, prompt_length, answer_length):
        ids = [rng.randrange(1, 999) for _ in range(prompt_length + answer_length)]
        return example_id, ids, [-100] * prompt_length + ids[prompt_length:]

    rows = [
        make_example(example_id, rng.randrange(25), rng.randrange(1, 15))
        for example_id in range(200)
    ]
    rows += [make_example(200, 120, 5), make_example(201, 0, 45), rows[0]]
    edge_cases = [
        (None, [5, None], [5]),
        (300, [7], None),
        (301, [], []),
        (302, None, None),
    ]
    examples_df = with_conflicting_columns(
        spark.createDataFrame(rows + edge_cases, EXAMPLE_SCHEMA)
    )

    actual = Counter()
    for pack in pack_examples(examples_df, limits, pool_bytes=20_000).collect():
        assert len(pack.input_ids) <= 50 and len(pack.example_ids) <= 4
        assert len(pack.labels) - pack.labels.count(-100) <= 20
        assert pack.position_ids == [
            pos for length in pack.seq_lengths for pos in range(length)
        ]
        segments = list(zip(pack.example_ids, pack.starts, pack.seq_lengths))
        assert all(
            start == 0 or example_id in (200, 201) for example_id, start, _ in segments
        )
        positions = [
            (example_id, start + pos)
            for example_id, start, length in segments
            for pos in range(length)
        ]
        actual.update(zip(positions, pack.input_ids, pack.labels, strict=True))
    rows += [(None, [5, 0], [5, -100]), (300, [7], [-100])]
    assert actual == Counter(
        ((key, pos), *pair)
        for key, *arrays in rows
        for pos, pair in enumerate(zip(*arrays))
    )
    assert pack_examples(examples_df.limit(0)).collect() == []


def assert_all_train_tokens_packed(packs, data_dir, limits=plans.INSTRUCTION_LIMITS):
    reference = by_hand.ReferenceModel(data_dir)
    examples = {
        key: reference.example(pair, cap=None)
        for key, pair in reference.pairs("train").items()
    }
    actual = Counter()
    for pack in packs:
        segments = zip(
            pack["example_ids"], pack["starts"], pack["seq_lengths"], strict=True
        )
        positions = [
            (example_id, start + pos)
            for example_id, start, length in segments
            for pos in range(length)
        ]
        actual.update(zip(positions, pack["input_ids"], pack["labels"], strict=True))
    assert actual == Counter(
        ((key, pos), *pair)
        for key, arrays in examples.items()
        for pos, pair in enumerate(zip(*arrays))
    )

    n_pieces = Counter(
        example_id for pack in packs for example_id in pack["example_ids"]
    )
    for key, (_, labels) in examples.items():
        within_limits = (
            len(labels) <= limits.tokens
            and len(labels) - labels.count(-100) <= limits.loss_tokens
        )
        assert (n_pieces[key] == 1) == within_limits
    usage = np.array(
        [
            (
                len(p["labels"]),
                len(p["starts"]),
                len(p["labels"]) - p["labels"].count(-100),
            )
            for p in packs
        ]
    )
    utilization = usage / astuple(limits)
    assert utilization.max() <= 1
    return utilization.mean(axis=0).max()


def test_long_qa_pairs_preserve_all_tokens(spark, folder_with):
    # The questions and answers are synthetic.
    texts = [("a" * 1200, "b" * 50), ("a" * 5000, "b"), ("a", "b" * 5000), ("a", "b")]
    data_dir = folder_with(
        qa_pairs=[(pair_id, "train", *pair) for pair_id, pair in enumerate(texts)]
    )
    assert_all_train_tokens_packed(
        collect_rows(plans.build_packed_instructions(spark, data_dir)), data_dir
    )


def test_sample_pairs_pack_with_high_utilization(spark, sample_dir):
    assert (
        assert_all_train_tokens_packed(
            collect_rows(plans.build_packed_instructions(spark, sample_dir)), sample_dir
        )
        > 0.95
    )


def test_edge_case_documents_round_trip_through_packing(spark, odd_docs):
    tokenizer, encode = load_tokenizer_and_reference()
    docs = odd_docs.unionByName(
        documents(spark, [(None, "no id")]), allowMissingColumns=True
    )
    pieces = collect_rows(pack_documents(docs, tokenizer))
    assert_contiguous(pieces)
    actual = [
        (
            p["doc_id"],
            p["start"],
            p["doc_tokens"],
            *np.frombuffer(p["ids"], "<u4").tolist(),
        )
        for p in pieces
    ]
    encoded = [
        (doc_id, [*encode(text), 0])
        for doc_id, text in [*EDGE_CASE_ROWS, (None, "no id")]
    ]
    expected = [
        (doc_id, pos, len(ids), *ids[pos : pos + 1024])
        for doc_id, ids in encoded
        for pos in range(0, len(ids), 1024)
    ]
    assert Counter(actual) == Counter(expected)


def test_packing_is_independent_of_partitioning_and_arrow_types(spark):
    docs = documents(spark, [make_text(seed % 90, seed) for seed in range(400)])
    limits = PackingLimits(256, 3, 256)
    expected = collect_rows(
        pack_documents(docs, CorpusTokenizer(), limits, pool_bytes=50_000)
    )
    assert_contiguous(expected, limits)
    with session_setting(spark, "spark.sql.execution.arrow.useLargeVarTypes", True):
        actual = collect_rows(
            pack_documents(
                docs.repartition(3), CorpusTokenizer(), limits, pool_bytes=50_000
            )
        )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("hot_id", [7, None])
def test_heavily_duplicated_row_is_distributed_across_pools(spark, hot_id):
    rows = [(hot_id, make_text(30))] * 3000 + [
        (doc_id, make_text(30, doc_id)) for doc_id in range(1000)
    ]
    with task_metrics(spark) as tasks:
        pieces = collect_rows(
            pack_documents(
                documents(spark, rows), CorpusTokenizer(), pool_bytes=100_000
            )
        )
    assert_contiguous(pieces)
    assert Counter(piece["doc_id"] for piece in pieces) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert max(task.shuffled for task in tasks) < len(rows) / 4


def test_empty_input(no_docs):
    assert pack_documents(no_docs, CorpusTokenizer()).collect() == []


def test_sample_documents_pack_with_little_padding(spark, sample_dir):
    _, encode = load_tokenizer_and_reference()
    ids_by_doc = {
        row["doc_id"]: [*encode(row["text"]), 0]
        for row in read_table_rows(sample_dir, "documents")
    }
    pieces = collect_rows(plans.build_packed_pieces(spark, sample_dir))
    assert assert_contiguous(pieces) > 0.98
    assert sum(piece["length"] for piece in pieces) == sum(
        map(len, ids_by_doc.values())
    )
    for piece in pieces:
        expected_ids = ids_by_doc[piece["doc_id"]][
            piece["start"] : piece["start"] + piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4").tobytes())


def reference_bin_packing(demands, limits):
    """Apply the packing heuristic one item at a time, without grouping identical items or repeating bins."""
    capacity = np.array(astuple(limits))
    pending = list(range(len(demands)))
    bins = []
    while pending:
        scarcity = sum(demands[item] / capacity for item in pending)
        scarcity, remaining, bin_items = scarcity / scarcity.max(), capacity, []

        def score_item(item):
            relative_demand = demands[item] / capacity
            size_penalty = (
                np.linalg.norm(relative_demand * scarcity) ** LENGTH_POWER
                if bin_items
                else 1
            )
            return (
                relative_demand
                * scarcity**2
                @ (remaining / capacity + scarcity - 1)
                / size_penalty
            )

        while candidates := [
            item for item in pending if (demands[item] <= remaining).all()
        ]:
            bin_items.append(best := max(candidates, key=score_item))
            pending.remove(best)
            remaining = remaining - demands[best]
        bins.append(bin_items)
    return bins


@pytest.mark.parametrize(
    "limits",
    [
        PackingLimits(1000, 64, 1000),
        PackingLimits(2000, 4, 700),
        PackingLimits(3000, 3, 1500),
    ],
    ids=str,
)
def test_bin_packing_matches_reference(limits):
    rng = random.Random(limits.tokens)
    demands = np.array(
        [
            (tokens, 1, rng.randint(0, tokens))
            for tokens in rng.sample(range(1, 700), 80)
        ]
    )
    bins = pack_bins_by_dot_product(demands[:, 0], demands[:, 2], limits)
    assert [bin_items.tolist() for bin_items in bins] == reference_bin_packing(
        demands, limits
    )
