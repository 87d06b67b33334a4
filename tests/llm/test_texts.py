"""Tests batch text helpers against plain Python and connected components against known results."""

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tuneprep.llm.components import component_roots
from tuneprep.llm.texts import (
    distinct,
    split_words,
    utf8_bytes,
    weighted_slices,
    windows,
)

TEXTS = st.lists(st.text("ab é\n\t\x0b\x1c\u00a0", max_size=40), min_size=1, max_size=6)


@given(TEXTS, st.integers(1, 8))
def test_window_codes_map_one_to_one_to_word_ngrams(texts, width):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    expected = [
        [tuple(row[pos : pos + width]) for pos in range(len(row) - width + 1)]
        for row in words
    ]
    codes = windows(split_words(pa.array(texts)).codes, width)
    pairs = set(zip(codes.values.tolist(), sum(expected, []), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({window for _, window in pairs})
    assert distinct(codes).lengths.tolist() == [len(set(row)) for row in expected]


@given(TEXTS)
def test_utf8_bytes_respects_slice_bounds(texts):
    assert list(
        map(bytes, utf8_bytes(pa.array(["before", *texts, "after"])[1:-1]))
    ) == list(map(str.encode, texts))


def test_oversized_entry_gets_its_own_slice():
    weights = np.array([2, 3, 9, 0, 5, 1])
    assert [weights[part].tolist() for part in weighted_slices(weights, 5)] == [
        [2, 3],
        [9],
        [0, 5],
        [1],
    ]


def test_component_roots_for_shuffled_chain_star_and_self_loops(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 500)),
        (7, 7),
        (900, 900),
        (-1, -2),
    ]
    roots_df = component_roots(spark.createDataFrame(edges * 2, "a long, b long"))
    assert sorted(roots_df.collect()) == [
        (-1, -2),
        *((n, 0) for n in range(1, 100)),
        *((n, 200) for n in range(201, 501)),
    ]
