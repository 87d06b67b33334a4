"""Naive row-at-a-time reference implementations used to verify the library's results."""

import json
import math
import re
import string
from collections import Counter
from functools import partial

import numpy as np
import regex

from tests.helpers import read_table_rows
from tuneprep.settings import SYSTEM_PROMPT

PRETOKENIZE_PATTERN = regex.compile(r"<\|[a-z_]+\|>| ?[\p{L}\p{N}]+|[^\p{L}\p{N}]")

# The headers_dated template prepends this to the system prompt. That template also trims every message.
PREAMBLE = "Gün: 01.03.2025\n\n"


def format_prompt(question, system_prompt=SYSTEM_PROMPT):
    return (
        f"<|begin_of_text|><|start_header_id|>system<|end_header_id|>\n\n{system_prompt}<|eot_id|>"
        f"<|start_header_id|>user<|end_header_id|>\n\n{question}<|eot_id|>"
        "<|start_header_id|>assistant<|end_header_id|>\n\n"
    )


def tokens(text, vocab):
    return [
        token
        for piece in PRETOKENIZE_PATTERN.findall(text)
        for token in ([piece] if piece in vocab else piece)
    ]


class ReferenceModel:
    """Reference tokenizer, model and metrics backed by a data directory's vocabulary and weights."""

    def __init__(self, data_dir):
        vocabulary = read_table_rows(data_dir, "token_vocab")
        self.ids = {row["token"]: row["token_no"] for row in vocabulary}
        self.spelling = {
            row["token_no"]: "" if row["is_special"] else row["token"]
            for row in vocabulary
        }
        self.vectors = {
            row["token_no"]: np.array(row["embedding"])
            for row in vocabulary
            if not row["is_special"]
        }
        self.stop = self.ids["<|eot_id|>"]
        self.weights = {
            (row["model_name"], row["prev_no"]): row["candidates"]
            for row in read_table_rows(data_dir, "model_weights")
        }
        self._pairs = read_table_rows(data_dir, "qa_pairs")

    def pairs(self, *splits):
        complete_rows = (
            row
            for row in self._pairs
            if None not in (row["instruction"], row["output"])
        )
        return {
            row["example_id"]: row
            for row in complete_rows
            if not splits or row["split"] in splits
        }

    def encode(self, text):
        return [
            self.ids.get(token, self.ids["<|unk|>"]) for token in tokens(text, self.ids)
        ]

    def decode(self, ids):
        return "".join(self.spelling[token] for token in ids)

    def example(self, pair, system_prompt=SYSTEM_PROMPT, cap=1024):
        """Return a QA pair's token ids and labels, truncated to ``cap`` tokens unless it is None."""
        prompt = self.encode(format_prompt(pair["instruction"], system_prompt))
        answer = self.encode(pair["output"] + "<|eot_id|>")
        return (prompt + answer)[:cap], ([-100] * len(prompt) + answer)[:cap]

    def scores(self, model, sequence):
        logits = [0.0] * len(self.ids)
        for candidate in self.weights[model, sequence[-1]]:
            logits[candidate["token_no"]] = candidate["logit"] + candidate[
                "repeat_weight"
            ] * sequence.count(candidate["token_no"])
        return logits

    def adapted_scores(self, sequence, lora_a, lora_b):
        """Return the base model's logits with a LoRA adapter applied (alpha = 2 * rank)."""
        return (
            self.scores("base", sequence) + 2 * (lora_b @ lora_a[sequence[-1]])
        ).tolist()

    def scorecard(self, pairs):
        """Compute BLEU, ROUGE-1/2/L and BERTScore precision, recall and F1 over (prediction, reference) pairs."""

        def f1(precision, recall):
            return (
                2 * precision * recall / (precision + recall)
                if precision + recall
                else 0
            )

        def rouge(*word_lists):
            overlaps = (
                (count_clipped_matches(*word_lists, 1), 0),
                (count_clipped_matches(*word_lists, 2), 1),
                (lcs_length(*word_lists), 0),
            )
            return [
                f1(*(overlap / max(len(words) - offset, 1) for words in word_lists))
                for overlap, offset in overlaps
            ]

        def bertscore(*texts):
            left, right = (
                [self.vectors[t] for t in self.encode(text) if t in self.vectors]
                for text in texts
            )
            if not (left and right):
                return 0, 0, 0
            cosines = np.inner(left, right) / np.outer(
                *(np.linalg.norm(vectors, axis=1) for vectors in (left, right))
            )
            precision = cosines.max(axis=1).mean()
            recall = cosines.max(axis=0).mean()
            return precision, recall, f1(precision, recall)

        means = np.mean(
            [[*rouge(*map(ascii_words, pair)), *bertscore(*pair)] for pair in pairs],
            axis=0,
        )
        return [corpus_bleu(pairs), *means]

    def assert_possible_answer(
        self, question, new_ids, text, limit=256, temperature=0.1, top_p=0.8
    ):
        """Assert that the tuned model could have sampled every token and that generation stopped correctly."""
        logits_fn = partial(self.scores, "tuned")
        self.assert_drawn(
            self.encode(format_prompt(question)),
            logits_fn,
            new_ids,
            text,
            limit,
            temperature,
            top_p,
        )

    def assert_drawn(
        self,
        prompt_ids,
        logits_fn,
        new_ids,
        text,
        limit=256,
        temperature=0.1,
        top_p=0.8,
        top_k=20,
    ):
        sequence = list(prompt_ids)
        for token in new_ids:
            assert token in nucleus_probabilities(
                logits_fn(sequence), temperature, top_p, top_k
            )
            sequence.append(token)
        assert self.stop not in new_ids[:-1]
        assert len(new_ids) == limit or (
            len(new_ids) < limit and new_ids[-1] == self.stop
        )
        assert text == self.decode(new_ids)


def nucleus_probabilities(logits, temperature, top_p, top_k=20):
    """Return the sampling probability of each token that passes top-k and top-p filtering."""
    top_tokens = sorted(range(len(logits)), key=logits.__getitem__, reverse=True)[
        :top_k
    ]
    weights = [
        math.exp((logits[token] - logits[top_tokens[0]]) / temperature)
        for token in top_tokens
    ]
    nucleus_size = next(
        n
        for n in range(1, len(top_tokens) + 1)
        if sum(weights[:n]) >= top_p * sum(weights)
    )
    return {
        token: weight / sum(weights[:nucleus_size])
        for token, weight in zip(top_tokens[:nucleus_size], weights)
    }


def bleu_words(text):
    text = text.replace("<skipped>", "").replace("-\n", "").replace("\n", " ")
    text = (
        text.replace("&quot;", '"')
        .replace("&amp;", "&")
        .replace("&lt;", "<")
        .replace("&gt;", ">")
    )
    text = "".join(
        f" {c} " if c in string.punctuation and c not in "',-." else c
        for c in f" {text} "
    )
    text = re.sub(
        r"([.,])([^0-9])", r" \1 \2", re.sub(r"([^0-9])([.,])", r"\1 \2 ", text)
    )
    return re.sub(r"([0-9])(-)", r"\1 \2 ", text).split()


def ascii_words(text):
    return re.findall("[a-z0-9]+", text.lower())


def unicode_words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())


def count_clipped_matches(left, right, n):
    ngram_counts = [
        Counter(zip(*(words[start:] for start in range(n)))) for words in (left, right)
    ]
    return (ngram_counts[0] & ngram_counts[1]).total()


def corpus_bleu(pairs):
    tokenized = [tuple(map(bleu_words, pair)) for pair in pairs]
    pred_length, ref_length = (sum(map(len, corpus)) for corpus in zip(*tokenized))
    precisions = [
        sum(count_clipped_matches(*pair, n) for pair in tokenized)
        / max(sum(max(len(pred) - n + 1, 0) for pred, _ in tokenized), 1)
        for n in (1, 2, 3, 4)
    ]
    return math.prod(precisions) ** 0.25 * math.exp(
        min(0, 1 - ref_length / max(pred_length, 1))
    )


def lcs_length(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for j, right_word in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_word == right_word
                else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def count_best_fit_packs(lengths, capacity):
    """Return the number of packs used by best-fit decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        if best_fit is None:
            free_space.append(capacity - length)
        else:
            free_space[free_space.index(best_fit)] -= length
    return len(free_space)


def validate_line(line):
    """Parse a JSONL line and return its status, instruction and output."""

    def reject_constant(constant):
        raise ValueError(constant)

    if not line.strip(" \t\r\n"):
        return "blank", None, None
    try:
        parsed = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return "malformed", None, None
    texts = parsed.get("instruction"), parsed.get("output")
    return (
        ("ok", *texts)
        if all(isinstance(text, str) for text in texts)
        else ("bad_field", None, None)
    )
