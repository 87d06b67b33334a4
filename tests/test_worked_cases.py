"""Test reports against hand-computed results on small tables. All rows are synthetic."""

import math

import pytest

from tests import by_hand
from tests.awkward import ASSISTANT_HEADER, SPECIAL_TOKENS, TOKENS, USER_HEADER, minute
from tuneprep.operators.ordering import with_learning_rate
from tuneprep.plans import chat, dataset, generation, lengths, runs, scoring, tokens
from tuneprep.settings import SYSTEM_PROMPT

STOP = TOKENS.index("<|eot_id|>")
CAT = TOKENS.index(" cat")

RUNS = [
    (run_id, None, "tiny", 8, 0.001, planned, None)
    for run_id, planned in ((1, 3000), (2, 20), (3, 500))
]

# Fields: run ID, split, step, example ID, summed loss, token count, minute.
LOG = [
    (1, "train", 1, 1, 12.0, 2, 0),
    (1, "train", 10, 2, 20.0, 6, 1),
    (1, "train", 1995, 3, 90.0, 9, 30),
    (1, "train", 1995, 3, 3.0, 3, 60),
    (1, "train", 2001, 4, math.nan, 5, 61),
    (1, "validation", 1000, 7, 6.0, 2, 20),
    (1, "validation", 1000, 8, 2.0, 2, 20),
    (1, "validation", 2000, 7, 1.0, 2, 80),
    (1, "validation", 2000, 7, 4.0, 2, 90),
    (1, "validation", 2000, 8, 5.0, 0, 90),
    (2, "train", 5, 1, 2.0, 1, 0),
    (2, "train", 20, 2, 3.0, 1, 15),
    (2, "validation", 20, 7, math.inf, 2, 15),
    (9, "validation", 1000, 7, 9.0, 3, 0),
    (9, "validation", 2000, 7, 3.0, 3, 0),
]


def result(plan, spark, data_dir, **options):
    return sorted(map(tuple, plan(spark, data_dir, **options).collect()))


def make_pair(example_id, split, n_tokens, n_supervised):
    """Build a QA pair of the given size. Three turns add 19 template tokens; each content character is one token."""
    n_answer = n_supervised - 1
    return (
        example_id,
        split,
        "x" * (n_tokens - 19 - len(SYSTEM_PROMPT) - n_answer),
        "y" * n_answer,
    )


@pytest.fixture
def log_dir(folder_with):
    records = [
        (record_id, *record[:-1], minute(record[-1]))
        for record_id, record in enumerate(LOG)
    ]
    return folder_with(training_runs=RUNS, loss_records=records + records[:2])


def test_run_report(spark, log_dir):
    # Run 1's loss drops from (12 + 20) / (2 + 6) to 3 / 3 at the retried step; its last bucket has no valid record.
    assert [(row[0], *row[4:]) for row in result(runs.run_report, spark, log_dir)] == [
        (1, 4.0, 1.0, 75.0, 2001, 1.5),
        (2, 2.0, 3.0, -50.0, 20, 0.25),
        (3, None, None, None, None, None),
    ]


def test_restart_points(spark, log_dir):
    assert result(runs.restart_points, spark, log_dir) == [
        (1, 2001, False, 2000, 1000, 1),
        (2, 20, True, None, None, 0),
        (3, 0, False, 0, 500, 0),
    ]


def test_checkpoint_validation_loss(spark, log_dir):
    # Both checkpoints of run 1 have loss 2, so the tie goes to the earlier one.
    assert result(runs.checkpoint_validation_loss, spark, log_dir) == [
        (1, 1000, 2, 4, 2.0, True),
        (1, 2000, 1, 2, 2.0, False),
        (9, 1000, 1, 3, 3.0, False),
        (9, 2000, 1, 3, 1.0, True),
    ]


def test_prediction_coverage(spark, folder_with):
    pairs = [
        *((n, "test", "q", "a") for n in (1, 2, 3, 4)),
        (5, "test", "q", None),
        (6, "train", "q", "a"),
    ]
    attempts = [
        (1, 1, "old", 0),
        (1, 1, None, 5),
        (1, 2, None, 5),
        (1, 2, "", 5),
        (1, 3, "new", 9),
        (1, 3, None, 1),
    ]
    attempts += [(1, 5, "no gold", 0), (2, 6, "not a test pair", 0)]
    rows = [(i, *attempt[:3], minute(attempt[3])) for i, attempt in enumerate(attempts)]
    data_dir = folder_with(qa_pairs=pairs, run_predictions=rows + [rows[0]] * 2)
    assert result(scoring.prediction_coverage, spark, data_dir) == [
        (1, 9, 2, 1, 3, 1, 2, 1),
        (2, 1, 0, 1, 0, 0, 0, 4),
    ]


def test_split_summary(spark, folder_with):
    texts = [("a", "b"), ("a", "b"), (" ", "b"), ("", "b"), ("", None), (None, "b")]
    pairs = [
        *((n, "train", *pair) for n, pair in enumerate(texts)),
        (6, "test", "a", ""),
        (7, "Test", "a", "b"),
    ]
    assert result(dataset.split_summary, spark, folder_with(qa_pairs=pairs)) == [
        ("Test", 1, 0.125, 0, 0),
        ("test", 1, 0.125, 0, 1),
        ("train", 6, 0.75, 2, 1),
    ]


def test_marker_conflicts(spark, folder_with):
    pairs = [
        (1, "train", "the cat <|EOT_ID|> <|other|>", "the"),
        (2, "train", "the", "the<|eot_id|> cat"),
        (3, "train", f"the{ASSISTANT_HEADER} cat", "the"),
        (4, "train", "the", f"the cat{USER_HEADER} sat"),
    ]
    # A header has five tokens. In pair 3, header search also labels " cat", the end-of-turn token and the real header.
    assert result(tokens.marker_conflicts, spark, folder_with(qa_pairs=pairs)) == [
        (2, 1, 4, 4),
        (3, 2, 2, 1 + 1 + 5 + 2),
        (4, 2, 2 + 5 + 2, 2),
    ]


def test_conversation_labels(spark, folder_with):
    turns = [
        (1, 30, "assistant", " sat on"),
        (1, 10, "assistant", "the"),
        (1, 20, "user", " cat"),
        (2, 0, "user", ""),
    ]
    turns += [(3, 0, "user", "the"), (3, 0, "user", " cat"), (4, 0, "assistant", None)]

    def header(role):
        return ["<|start_header_id|>", role, "<|end_header_id|>", "\n", "\n"]

    prefix = [
        *header("assistant"),
        "the",
        "<|eot_id|>",
        *header("user"),
        " cat",
        "<|eot_id|>",
        *header("assistant"),
    ]
    expected = [
        (
            1,
            [*prefix, " sat"],
            [None] * 5 + ["the", "<|eot_id|>"] + [None] * 12 + [" sat"],
            3,
            True,
        ),
        (2, [*header("user"), "<|eot_id|>"], [None] * 6, 0, False),
    ]
    ids = {token: token_id for token_id, token in enumerate(TOKENS)} | {None: -100}
    assert result(
        tokens.conversation_labels,
        spark,
        folder_with(conversations=turns),
        max_length=21,
    ) == [
        (
            chat_id,
            [ids[t] for t in ["<|begin_of_text|>", *input_tokens]],
            [ids[t] for t in [None, *labels]],
            *counts,
        )
        for chat_id, input_tokens, labels, *counts in expected
    ]


@pytest.fixture
def generations_dir(folder_with):
    outputs = [
        (1, 2, [STOP, CAT, CAT, CAT, STOP, STOP]),
        (1, 1, [STOP] + [CAT] * 256),
        (1, 1, [CAT] * 256),
    ]
    outputs += [(2, 3, [CAT]), (2, -1, [CAT]), (2, None, [CAT]), (2, 0, None)]
    rows = [(i, *output, minute(0)) for i, output in enumerate(outputs)]
    return folder_with(raw_generations=rows + rows[:1])


def test_strip_prompt(spark, generations_dir):
    answers = [
        ([CAT, CAT, STOP, STOP], 4),
        ([CAT] * 256, 256),
        ([CAT] * 255, 255),
        ([], 0),
        *[(None, None)] * 3,
    ]
    assert result(tokens.strip_prompt, spark, generations_dir) == [
        (n, *answer) for n, answer in enumerate(answers)
    ]


def test_generation_stop_report(spark, generations_dir):
    assert result(generation.generation_stop_report, spark, generations_dir) == [
        (1, 3, 1, 1, 1, (2 + 256) / 2),
        (2, 4, 0, 0, 4, None),
    ]


def test_packing_gain(spark, folder_with):
    sizes = [200, 300, 2000, 224, 200, 200, 250, 200, 474]
    pairs = [make_pair(10 * n, "train", size, 5) for n, size in enumerate(sizes)] + [
        make_pair(5, "test", 400, 5)
    ]
    # After truncation, the train examples fill exactly three packs. Batch padding is 100, 1024 - 224, 0 and 50 tokens.
    assert result(lengths.packing_gain, spark, folder_with(qa_pairs=pairs)) == [
        ("test", 1, 400, 0, 1, 1, 1, 1.0),
        ("train", 9, 3072, 950, 2, 3, 1, 2.0),
    ]


def test_max_length_sweep(spark, folder_with):
    pairs = [
        make_pair(1, "train", 256, 56),
        make_pair(2, "train", 600, 88),
        make_pair(3, "train", 3000, 2700),
    ]
    # The answers start at token offsets 200, 512 and 300.
    assert [
        row[1:]
        for row in result(lengths.max_length_sweep, spark, folder_with(qa_pairs=pairs))
    ] == [
        (256, 3, 2, 2, 3 * 256, 56, 88 + 2700),
        (512, 3, 2, 1, 256 + 2 * 512, 56 + 212, 88 + 2488),
        (1024, 3, 1, 0, 256 + 600 + 1024, 56 + 88 + 724, 1976),
        (2048, 3, 1, 0, 256 + 600 + 2048, 56 + 88 + 1748, 952),
        (4096, 3, 0, 0, 256 + 600 + 3000, 56 + 88 + 2700, 0),
    ]


@pytest.fixture
def lengths_dir(folder_with):
    sizes = [*((size, 5) for size in range(200, 280, 10)), (1024, 256), (1500, 257)]
    pairs = [make_pair(n, "train", *size) for n, size in enumerate(sizes)]
    return folder_with(
        qa_pairs=[*pairs, (10, "train", None, "y"), (11, "test", "x", None)]
    )


def test_length_profile(spark, lengths_dir):
    assert result(lengths.length_profile, spark, lengths_dir) == [
        ("train", 10, 4404, 440.4, 240, 1024, 1500, 1500, 1, 1500 - 1024)
    ]


def test_length_quantiles(spark, lengths_dir):
    quantiles = {
        "answer": (5, 256, 257, 257),
        "prompt": (235, 768, 1243, 1243),
        "total": (240, 1024, 1500, 1500),
    }
    assert result(lengths.length_quantiles_approx, spark, lengths_dir) == [
        ("train", segment, percentile, 10, n_tokens)
        for segment, values in quantiles.items()
        for percentile, n_tokens in zip((50, 90, 95, 99), values)
    ]


def test_generation_budget(spark, lengths_dir):
    # A 256-token answer and a 768-token prompt are exactly at their limits, so both fit.
    assert result(lengths.generation_budget, spark, lengths_dir) == [
        ("train", 10, 1, 1, 552 / 553)
    ]


def test_loss_curve(spark, log_dir):
    assert result(runs.loss_curve, spark, log_dir) == [
        (1, 10, 2, 0, 8, (12 + 20) / 8),
        (1, 2000, 1, 0, 3, 1.0),
        (1, 2010, 0, 1, 0, None),
        (2, 10, 1, 0, 1, 2.0),
        (2, 20, 1, 0, 1, 3.0),
    ]


def test_learning_rates(spark):
    rates_df = with_learning_rate(
        spark.range(1, 7).toDF("step"), peak=8.0, warmup_steps=2
    )
    assert [row.learning_rate for row in sorted(rates_df.collect())] == [
        0,
        4,
        8,
        6,
        4,
        2,
    ]


def test_token_round_trip(spark, folder_with):
    long_pair = make_pair(3, "train", 1030, 10)
    pairs = [
        (1, "test", "the cat", "🙂"),
        (2, "train", "Q?", ""),
        long_pair,
        (4, "train", None, "the"),
    ]
    assert result(tokens.token_round_trip, spark, folder_with(qa_pairs=pairs)) == [
        (1, by_hand.format_prompt("the cat") + "🙂<|eot_id|>", 0, True),
        (2, by_hand.format_prompt("<|unk|><|unk|>") + "<|eot_id|>", 2, False),
        (3, by_hand.format_prompt(long_pair[2]) + "yyyy", 0, False),
    ]


def test_decode_generations(spark, folder_with):
    outputs = [
        (2, [STOP, CAT, CAT, None, STOP, len(TOKENS), CAT]),
        (5, [CAT]),
        (-1, [CAT, -1]),
        (0, None),
    ]
    rows = [(i, 1, *output, minute(0)) for i, output in enumerate(outputs)]
    assert result(
        tokens.decode_generations, spark, folder_with(raw_generations=rows * 2)
    ) == [
        (0, " cat cat", "<|eot_id|> cat cat<|eot_id|> cat", 2),
        (1, "", " cat", 0),
        (2, None, " cat", 1),
        (3, None, None, None),
    ]


def prompt_ids(*question):
    turns = {
        "system": [*SYSTEM_PROMPT, "<|eot_id|>"],
        "user": [*question, "<|eot_id|>"],
        "assistant": [],
    }
    rendered = (
        ["<|start_header_id|>", role, "<|end_header_id|>", "\n", "\n", *body]
        for role, body in turns.items()
    )
    return [TOKENS.index(token) for token in sum(rendered, ["<|begin_of_text|>"])]


def test_pad_prompt_batches(spark, folder_with):
    prompts = [" cat cat cat", None, *[" cat"] * 7, ""]
    requests = [(i, prompt, 0, minute(0)) for i, prompt in enumerate(prompts)]
    n = len(prompt_ids())
    assert result(
        tokens.pad_prompt_batches, spark, folder_with(prompt_requests=requests * 2)
    ) == [
        (0, 0, n + 3, prompt_ids(" cat", " cat", " cat"), [1] * (n + 3)),
        *(
            (i, 0, n + 3, [STOP, STOP, *prompt_ids(" cat")], [0, 0] + [1] * (n + 1))
            for i in range(2, 9)
        ),
        (9, 1, n, prompt_ids(), [1] * n),
    ]


def test_pad_validation_batches(spark, folder_with):
    answers = {30: " cat", 10: "", 20: " cat cat", 15: None}
    pairs = [(key, "validation", "", answer) for key, answer in answers.items()] + [
        (11, "train", "", "")
    ]
    prompt, prompt_labels, prompt_attention = (
        (ids := prompt_ids()),
        [-100] * len(ids),
        [1] * len(ids),
    )
    assert result(
        tokens.pad_validation_batches, spark, folder_with(qa_pairs=pairs)
    ) == [
        (
            10,
            0,
            [*prompt, STOP, STOP, STOP],
            [*prompt_labels, STOP, -100, -100],
            [*prompt_attention, 1, 0, 0],
        ),
        (
            20,
            0,
            [*prompt, CAT, CAT, STOP],
            [*prompt_labels, CAT, CAT, STOP],
            [*prompt_attention, 1, 1, 1],
        ),
        (
            30,
            1,
            [*prompt, CAT, STOP],
            [*prompt_labels, CAT, STOP],
            [*prompt_attention, 1, 1],
        ),
    ]


def test_render_conversations(spark, folder_with):
    turns = [
        (1, 9, "assistant", " b "),
        (1, -2, "user", "a"),
        (1, -2, "user", "a"),
        (1, None, "user", "lost"),
    ]
    turns += [
        (2, 0, "user", "a"),
        (2, 0, "user", "b"),
        (3, 0, "user", "a"),
        (3, 1, None, "b"),
    ]
    assert result(
        chat.render_conversations, spark, folder_with(conversations=turns)
    ) == [
        (
            1,
            2,
            f"<|begin_of_text|>{USER_HEADER}a<|eot_id|>{ASSISTANT_HEADER} b <|eot_id|>",
        ),
        (3, 2, None),
    ]


def test_render_with_templates(spark, folder_with):
    templates = [
        ("as is", "^", "<", ">", ";", None, False),
        ("trim", "", "[", "]", "|", " today ", True),
    ]
    data_dir = folder_with(
        chat_templates=templates,
        qa_pairs=[(1, "test", "\xa0q ", "a\x1f"), (2, "test", "q", None)],
    )
    assert result(chat.render_with_templates, spark, data_dir, system_prompt=" s") == [
        ("as is", 1, "^<system> s;<user>\xa0q ;<assistant>a\x1f;"),
        ("as is", 2, None),
        ("trim", 1, "[system] today s|[user]q|[assistant]a|"),
        ("trim", 2, None),
    ]


GOLD = {1: "the cat sat on the mat", 2: "baş ağrısı", 3: "x" * 65}
ANSWERS = {1: [GOLD[1], "bağ ağrısı"], 9: ["the cat", None, GOLD[3]]}

# Run 1 matches 7 of 8 unigrams, 5 of 6 bigrams and all higher-order n-grams.
PRECISION = (7 / 8 * 5 / 6) ** 0.25


@pytest.fixture
def scored_dir(folder_with):
    return folder_with(
        qa_pairs=[(key, "test", "q", reference) for key, reference in GOLD.items()],
        run_predictions=[
            (10 * run + key, run, key, text, minute(0))
            for run in ANSWERS
            for key, text in enumerate(ANSWERS[run], 1)
        ],
        training_runs=RUNS,
        loss_records=[
            (record_id, *record[:-1], minute(record[-1]))
            for record_id, record in enumerate(LOG)
        ],
    )


def approx_rows(*rows):
    return list(map(pytest.approx, rows))


def test_rouge_unicode_summary(spark, scored_dir):
    assert result(scoring.rouge_unicode_summary, spark, scored_dir) == approx_rows(
        (1, 3, (1 + 0.5) / 3, 1 / 3, (1 + 0.5) / 3),
        (9, 3, (0.5 + 1) / 3, 1 / 9, (0.5 + 1) / 3),
    )


def test_compare_base_and_tuned(spark, folder_with):
    # The tuned model generates the gold answer. The base model repeats a token whose cosine similarity
    # to every other token is 3 / 5.
    sequence = ["\n", "the", " cat", " sat", " on", "<|eot_id|>"]
    transitions = {"base": {}, "tuned": dict(zip(sequence, sequence[1:]))}
    weights = [
        (
            name,
            previous_id,
            [(TOKENS.index(transitions[name].get(token, " mat")), 5.0, 0.0)],
        )
        for name in transitions
        for previous_id, token in enumerate(TOKENS)
    ]
    vocab = [
        (t, n, t in SPECIAL_TOKENS, [3, 4] if t == " mat" else [1, 0])
        for n, t in enumerate(TOKENS)
    ]
    data_dir = folder_with(
        qa_pairs=[(1, "test", "q", "the cat sat on")],
        model_weights=weights,
        token_vocab=vocab,
    )
    assert result(generation.compare_base_and_tuned, spark, data_dir) == approx_rows(
        ("base", 1, 1, 0, 0, 0, 0, 0.6, 0.6, 0.6), ("tuned", 1, 0, *[1] * 7)
    )
