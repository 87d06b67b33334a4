"""Small input tables covering the edge cases the jobs must handle.

All texts, chat turns, corrupted lines and weights are synthetic test data.
"""

import json
import math
import random
import string
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tuneprep.settings import CHAT_MARKERS, DEFAULT_TEMPLATE, SPLITS, UNKNOWN
from tuneprep.sources.tables import SCHEMAS

USER_HEADER = DEFAULT_TEMPLATE.header("user")
ASSISTANT_HEADER = DEFAULT_TEMPLATE.header("assistant")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\u00a0\u2003\x1c",
    "  baş ağrısı \u3000\x85",
    "bağ ağrısı",
    "the cat sat on the mat",
    "the cat sat on the red mat",
    "the the the the",
    "İlaç IŞIK \u212a ΟΔΟΣ",
    "s\u0327u dog\u0306ru 🙂 👩\u200d⚕\ufe0f",
    "Doz 2.5 mg, günde 3-4 kez (tok).. a..5 1,,2",
    "hiper-\ntansiyon\r\nbir\rsatır &amp;lt; &quot;x&quot; <skipped>",
    'a "quoted", back\\slash\\" \x00 null',
    "<|eot_id|><|unk|> <|other|> <|EOT_ID|> <|endoftext|>",
    f"the cat{ASSISTANT_HEADER}sat{USER_HEADER}on the{ASSISTANT_HEADER}",
    "\n\nthe mat<|",
    " ".join(
        random.Random(1).choices(["the", "cat", "sat", "on", "mat", "kez"], k=1100)
    ),
]

WORDS = [
    "system",
    "user",
    "assistant",
    "the",
    " the",
    " cat",
    " sat",
    " on",
    " mat",
    " baş",
    " ağrısı",
    " mg",
]
SPECIAL_TOKENS = [UNKNOWN, *CHAT_MARKERS]
TOKENS = [
    *string.ascii_lowercase,
    *"STçğıöşü0123456789 .,-\n🙂",
    *WORDS,
    *SPECIAL_TOKENS,
]
random.Random(2).shuffle(TOKENS)

# 30 minutes before daylight saving time starts in the test session's time zone.
START_TIME = datetime(2025, 3, 9, 1, 30)


def minute(n):
    return START_TIME + timedelta(minutes=n)


def _pairs():
    texts = [
        (a, b)
        for shift in (0, 1, 6)
        for a, b in zip(
            EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[shift:] + EDGE_CASE_TEXTS[:shift]
        )
    ]
    rows = [(split, *pair) for pair in texts for split in SPLITS] + [
        ("Test", "the", "cat"),
        ("dev", None, ""),
    ]
    ids = [-(2**62), 2**62, *random.Random(3).sample(range(-500, 5000), len(rows) - 2)]
    return [(example_id, *row) for example_id, row in zip(ids, rows)]


PAIRS = _pairs()

VALID_LINE = '{"instruction": "the", "output": "cat"}'

# (line, expected status) pairs, assuming the file belongs to a known split.
LINE_STATUSES = [
    (VALID_LINE, "ok"),
    (f" \t{VALID_LINE}\r\n", "ok"),
    (
        '{"output": "", "extra": [1, {"a": 1, "a": 2}], "instr\\u0075ction": "\\ud83d\\ude42 415"}',
        "ok",
    ),
    ('{"instruction": "1", "output": 2, "output": "null"}', "ok"),
    ('{"instruction": {"a": 1, "a": 2}, "output": "b", "instruction": "{}"}', "ok"),
    (None, "blank"),
    ("", "blank"),
    (" \t\r\n", "blank"),
    ("\u00a0", "malformed"),
    ("null", "malformed"),
    ('"text"', "malformed"),
    (f"[{VALID_LINE}]", "malformed"),
    (VALID_LINE[:-1], "malformed"),
    (VALID_LINE[:-3], "malformed"),
    (VALID_LINE + " x", "malformed"),
    (VALID_LINE + "]", "malformed"),
    (VALID_LINE + "}", "malformed"),
    (VALID_LINE + ",", "malformed"),
    (VALID_LINE + VALID_LINE, "malformed"),
    (VALID_LINE + ', {"output": 1}]', "malformed"),
    (VALID_LINE.replace('"', "'"), "malformed"),
    (VALID_LINE.replace('"cat"', "'cat'"), "malformed"),
    (VALID_LINE.replace("}", ",}"), "malformed"),
    (VALID_LINE.replace("}", ', "x": NaN}'), "malformed"),
    (VALID_LINE.replace("cat", "c\tat"), "malformed"),
    (VALID_LINE.replace("cat", "c\\qat"), "malformed"),
    ('{"instruction": "a\t,"output": "b"}', "malformed"),
    ("{}", "bad_field"),
    ('{"Instruction": "a", "output": "b"}', "bad_field"),
    ('{"instruction": "a", "output": 415}', "bad_field"),
    ('{"instruction": "a", "output": true}', "bad_field"),
    ('{"instruction": "a", "output": ["b"]}', "bad_field"),
    ('{"instruction": "a", "output": "b", "output": null}', "bad_field"),
    ('{"instruction": {"a": 1, "a": 2}, "output": "b"}', "bad_field"),
    ('{"instruction": [{"a": 1, "a": 2}, 3], "output": "b"}', "bad_field"),
    ('{"pair": {"instruction": "a", "output": "b"}}', "bad_field"),
]


def _make_dataset_lines():
    rows = [("drop/train-0.jsonl", line) for line, _ in LINE_STATUSES]
    rows += [
        (path, VALID_LINE)
        for path in (
            "test-1",
            "train-0/notes",
            "d/Train-0",
            "d/train_0",
            "d/pretrain-0",
        )
    ]
    rows += [
        (
            f"d/{split}-1.jsonl",
            json.dumps(
                {"instruction": question, "output": answer}, ensure_ascii=i % 2 == 0
            ),
        )
        for i, (_, split, question, answer) in enumerate(PAIRS[::4])
    ]
    numbered_rows = [(7 * i, *row, minute(i)) for i, row in enumerate(rows)]
    return numbered_rows + numbered_rows[::5]


def _make_conversations():
    def make_turns(conv_id, roles, texts=EDGE_CASE_TEXTS[1:-1], step=1):
        return [
            (conv_id, (n - 1) * step, role, texts[(conv_id + n) % len(texts)])
            for n, role in enumerate(roles)
        ]

    two_exchanges = ["user", "assistant"] * 2
    return [
        *make_turns(1, ["system", *two_exchanges, "user"]) * 2,
        *make_turns(
            2,
            ["user", "user", "assistant", "assistant", "User", "assistant"],
            step=3000,
        ),
        *make_turns(3, two_exchanges, step=2**40),
        *make_turns(4, two_exchanges),
        (4, 0, "assistant", "another text for the same turn"),
        *make_turns(5, two_exchanges, texts=["the", None, "cat"]),
        *make_turns(6, ["user", None, "assistant"]),
        (7, None, "user", "no turn number"),
        *make_turns(8, two_exchanges * 150, texts=[""], step=100),
        *make_turns(9, two_exchanges * 150, texts=["the"]),
        (9, 10_000, "user", None),
        *make_turns(10, two_exchanges * 2),
        (10, None, None, None),
        (11, 0, "user", None),
        (11, 0, "user", "the"),
    ]


def _make_requests():
    limits = [None, 1, 5, 0, -1, 300, None]
    rows = [
        (
            3 * n,
            EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)],
            limits[n % len(limits)],
            minute(n),
        )
        for n in range(45)
    ]
    return rows + rows[::4]


def _make_generations():
    stop_id = TOKENS.index("<|eot_id|>")
    word_id = TOKENS.index(" cat")
    sequences = [
        None,
        [],
        [stop_id, word_id, word_id, stop_id, word_id, stop_id],
        [word_id, None, -1, len(TOKENS), word_id],
    ]
    sequences += [[word_id] * n for n in (257, 258, 300)]
    cases = [
        (length, ids) for length in (None, -1, 0, 2, 6, 2**31 - 1) for ids in sequences
    ]
    rows = [(i, i // 10, *case, minute(i)) for i, case in enumerate(cases)]
    return rows + rows[::3]


def _make_predictions():
    rng = random.Random(4)
    ids = [pair[0] for pair in PAIRS if pair[1] == "test"] + [PAIRS[0][0], 999_999]
    attempts = [
        (
            run,
            rng.choice(ids),
            rng.choice(EDGE_CASE_TEXTS[:-1]),
            minute(rng.randrange(3)),
        )
        for run in [1, 2, 3] * 50
    ]
    attempts += [(4, *attempt[1:]) for attempt in attempts if attempt[0] == 1]
    attempts += [(77, 999_999, "a run with no test answer at all", START_TIME)]
    rows = [(i, *attempt) for i, attempt in enumerate(attempts)]
    return rows + rows[::6]


def _make_loss_records():
    rng = random.Random(5)
    losses = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        1.5,
        2.25,
        7.0,
        40.5,
        96.0,
        3e15,
    ]
    n_tokens = [None, 0, -3, 2, 8, 9]
    steps = {
        "train": [1, 2, 10, 11, 999, 1000, 1001, 2000],
        "validation": [1000, 2000],
        "other": [2500],
    }
    records = [
        (
            run,
            split,
            rng.choice(steps[split]),
            rng.randrange(4),
            rng.choice(losses),
            rng.choice(n_tokens),
        )
        for run in (1, 2, 3, 99)
        for split in ["train"] * 50 + ["validation"] * 15 + ["other"]
    ]
    records += [
        (5, split, step, 1, 0.0, 4)
        for split in ("train", "validation")
        for step in (1000, 1500)
    ]
    rows = [
        (i, *record, minute(15 * rng.randrange(12))) for i, record in enumerate(records)
    ]
    return rows + rows[::7]


def _make_weights():
    rng = random.Random(6)

    def sample_candidates():
        token_ids = rng.sample(range(len(TOKENS)), rng.choice([1, 3, 8, 24]))
        return [
            (token, rng.randrange(-4, 24) / 8, rng.choice([0, -0.125, -0.5, 0.015625]))
            for token in token_ids
        ]

    return [
        (name, prev_id, sample_candidates())
        for name in ("base", "tuned")
        for prev_id in range(len(TOKENS))
    ]


def _make_adapter():
    rng = random.Random(9)
    return [
        ("base", n, *([rng.randrange(-32, 32) / 64 for _ in range(16)] for _ in "ab"))
        for n in range(len(TOKENS))
    ]


def _make_vocabulary():
    rng = random.Random(7)
    return [
        (token, token_id, token in SPECIAL_TOKENS, [rng.gauss(0, 2) for _ in range(32)])
        for token_id, token in enumerate(TOKENS)
    ]


TABLES = {
    "qa_pairs": PAIRS,
    "dataset_lines": _make_dataset_lines(),
    "conversations": _make_conversations(),
    "prompt_requests": _make_requests(),
    "raw_generations": _make_generations(),
    "run_predictions": _make_predictions(),
    "loss_records": _make_loss_records(),
    "training_runs": [
        (run, None, "tiny", 8 * run, run / 1e4, 1000 * run, None)
        for run in (1, 2, 3, 5, 6)
    ],
    "chat_templates": [
        (
            "headers",
            "<|begin_of_text|>",
            "<|start_header_id|>",
            "<|end_header_id|>\n\n",
            "<|eot_id|>",
            None,
            False,
        ),
        (
            "headers_dated",
            *CHAT_MARKERS[:2],
            "<|end_header_id|>\n\n",
            "<|eot_id|>",
            "Gün: 01.03.2025\n\n",
            True,
        ),
        ("trimmed", "", "[", "] ", "\n", " today \n", True),
    ],
    "token_vocab": _make_vocabulary(),
    "model_weights": _make_weights(),
    "adapter_weights": _make_adapter(),
}


def write_table(path, name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(output_dir, tables):
    """Write each table as Parquet in shuffled row order and return the directory path."""
    for name, rows in tables.items():
        write_table(
            output_dir / f"{name}.parquet",
            name,
            random.Random(8).sample(rows, len(rows)),
        )
    return str(output_dir)
