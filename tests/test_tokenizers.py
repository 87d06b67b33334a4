"""Test tokenizers and word-splitting rules against plain Python references, using synthetic edge-case strings."""

import os
import unicodedata
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import awkward, by_hand
from tests.helpers import index_by_key, collect_rows
from tuneprep.functions import words
from tuneprep.models.tokenizers import BytePairTokenizer, VocabularyTokenizer
from tuneprep.plans.tokens import tokenize_byte_pairs
from tuneprep.settings import CHAT_MARKERS

TEXT_FRAGMENTS = [
    *"aZğşİIıΣ07²٣.,-_'/\\<|> \n\r\t\x00\x1c\x85\xa0🙂\N{COMBINING CEDILLA}\N{KELVIN SIGN}\N{LINE SEPARATOR}",
    *[
        "the",
        " cat",
        "'s",
        "  ",
        "-\n",
        "&amp;",
        "&lt;",
        "lt;",
        "<skipped>",
        "<|",
        "|>",
        "<|x|>",
        "<|endoftext|>",
    ],
    *awkward.SPECIAL_TOKENS,
]
text_batches = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
    min_size=1,
    max_size=6,
)
property_test_settings = settings(max_examples=300, deadline=None, database=None)

TOKENIZER = VocabularyTokenizer(awkward.TOKENS, awkward.SPECIAL_TOKENS)


def make_sliced_array(texts):
    """Return the texts as a slice of a larger Arrow array, as they arrive in Spark batches."""
    return pa.array(["before", *texts, "after"])[1:-1]


@property_test_settings
@given(text_batches)
def test_vocabulary_tokenizer_matches_reference(texts):
    ids, offsets = TOKENIZER.encode(make_sliced_array(texts))
    decoded = TOKENIZER.decode(ids, skip_special=False).to_pylist()
    for text, row_ids, row_offsets, decoded_text in zip(
        texts, ids, ids.like(offsets), decoded, strict=True
    ):
        tokens = by_hand.tokens(text, awkward.TOKENS)
        expected = [token if token in awkward.TOKENS else "<|unk|>" for token in tokens]
        assert [awkward.TOKENS[token_id] for token_id in row_ids] == expected
        assert row_offsets.tolist() == [0, *accumulate(map(len, tokens))][:-1]
        assert decoded_text == "".join(expected)


def test_word_characters_are_exactly_unicode_letters_and_numbers():
    characters = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    ids, _ = TOKENIZER.encode(pa.array([f"the{character}" for character in characters]))
    assert (ids.lengths == 4).tolist() == [
        unicodedata.category(character)[0] in "LN" for character in characters
    ]


def test_tokens_do_not_cross_row_boundaries():
    ids, _ = TOKENIZER.encode(
        pa.array(["the", "the", " ", "the", "<|", "", "the", "|>"])
    )
    assert ids.lengths.tolist() == [1, 1, 1, 1, 2, 0, 1, 2]


@pytest.mark.parametrize("rule", ["bleu_words", "ascii_words", "unicode_words"])
@property_test_settings
@given(text_batches)
def test_word_tokenizers_match_reference(rule, texts):
    actual = [
        [word for word in row if word]
        for row in getattr(words, rule)(make_sliced_array(texts)).to_pylist()
    ]
    assert actual == [getattr(by_hand, rule)(text) for text in texts]


def test_trailing_space_is_not_a_word_regardless_of_adjacent_memory():
    for _ in range(200):
        pa.array([b"\xff" * 40] * 20)
        assert [
            word
            for word in words.bleu_words(pa.array(["_a<|x|>"])).flatten().to_pylist()
            if word.isspace()
        ] == []


def load_subword_tokenizers(name):
    """Load a vocabulary file as both a ``BytePairTokenizer`` and a reference ``tokenizers.Tokenizer``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    reference = pytest.importorskip("tokenizers").Tokenizer.from_file(path)
    reference.add_special_tokens(list(CHAT_MARKERS))
    reference.post_processor = None
    return BytePairTokenizer(path), reference


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def subwords(request):
    return load_subword_tokenizers(request.param)


@property_test_settings
@given(text_batches)
def test_subword_encoding_matches_full_text_reference(subwords, texts):
    tokenizer, reference = subwords
    ids, offsets = tokenizer.encode(make_sliced_array(texts))
    expected = reference.encode_batch(texts, add_special_tokens=False)
    assert ids.to_arrow().to_pylist() == [encoding.ids for encoding in expected]
    assert offsets.tolist() == [
        start for encoding in expected for start, _ in encoding.offsets
    ]


def test_tokenize_byte_pairs_matches_reference_and_masks_prompt_by_byte_offset(
    spark, data_dir
):
    _, reference = load_subword_tokenizers("byte_bpe_50k.json")
    assert [reference.token_to_id(marker) for marker in CHAT_MARKERS] == [
        50257,
        50258,
        50259,
        50260,
    ]
    pairs = by_hand.ReferenceModel(data_dir).pairs()
    rows = index_by_key(
        collect_rows(tokenize_byte_pairs(spark, data_dir)), "example_id"
    )
    assert rows.keys() == pairs.keys()
    for example_id, row in rows.items():
        prompt = by_hand.format_prompt(pairs[example_id]["instruction"])
        text = prompt + pairs[example_id]["output"] + "<|eot_id|>"
        ids = reference.encode(text, add_special_tokens=False).ids
        byte_offsets = accumulate(
            (len(reference.id_to_token(token)) for token in ids), initial=0
        )
        answer_start = len(prompt.encode())
        assert (row["input_ids"], row["n_tokens"]) == (ids, len(ids))
        assert row["labels"] == [
            token if start >= answer_start else -100
            for token, start in zip(ids, byte_offsets)
        ]


def test_byte_pair_encoding_round_trips():
    tokenizer, _ = load_subword_tokenizers("byte_bpe_50k.json")
    ids, _ = tokenizer.encode(pa.array(awkward.EDGE_CASE_TEXTS[1:]))
    assert (
        tokenizer.decode(ids, skip_special=False).to_pylist()
        == awkward.EDGE_CASE_TEXTS[1:]
    )


def test_missing_token_error_includes_token():
    with pytest.raises(ValueError, match="no token 'dog'"):
        TOKENIZER.token_id("dog")
