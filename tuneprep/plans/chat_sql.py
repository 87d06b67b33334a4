"""DuckDB SQL reference implementations of the chat plans."""

from tuneprep.settings import SYSTEM_PROMPT

WHITE_SPACE = r"[\pZ\x09-\x0d\x1c-\x1f\x85]"


def header(role: str) -> str:
    return (
        f"'<|start_header_id|>' || {role} || '<|end_header_id|>' || chr(10) || chr(10)"
    )


def turn(role: str, content: str) -> str:
    return f"{header(role)} || {content} || '<|eot_id|>'"


def prompt_text(question: str) -> str:
    system = turn("'system'", f"'{SYSTEM_PROMPT}'")
    user = turn("'user'", question)
    return f"""('<|begin_of_text|>' || {system} || {user} || {header("'assistant'")})"""


TRAINING_TEXT = f"({prompt_text('instruction')} || output || '<|eot_id|>')"

TRAINING_MESSAGES = f"""
SELECT example_id, split,
       [{{role: 'system', content: '{SYSTEM_PROMPT}'}},
        {{role: 'user', content: instruction}},
        {{role: 'assistant', content: output}}] AS messages
FROM qa_pairs
"""

PROMPT_MESSAGES = f"""
SELECT DISTINCT request_id,
       [{{role: 'system', content: '{SYSTEM_PROMPT}'}}, {{role: 'user', content: prompt}}] AS messages
FROM prompt_requests
"""

TRAINING_TEXTS = f"SELECT example_id, split, {TRAINING_TEXT} AS text FROM qa_pairs"

GENERATION_PROMPTS = (
    f"SELECT DISTINCT request_id, {prompt_text('prompt')} AS text FROM prompt_requests"
)

TEXTS_BY_TEMPLATE = f"""
SELECT template_name, example_id,
       begin_text
       || header_open || 'system' || header_close || coalesce(system_preamble, '') || contents[1] || turn_end
       || header_open || 'user' || header_close || contents[2] || turn_end
       || header_open || 'assistant' || header_close || contents[3] || turn_end AS text
FROM (SELECT *,
             [if(trim_content, regexp_replace(content, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g'), content)
              FOR content IN ['{SYSTEM_PROMPT}', instruction, output]] AS contents
      FROM (SELECT *, unnest((SELECT list(t) FROM chat_templates t), recursive := true) FROM qa_pairs))
"""

ORDERED_TURNS = """
SELECT *
FROM (SELECT DISTINCT * FROM conversations WHERE turn IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY conv_id) = count(DISTINCT turn) OVER (PARTITION BY conv_id)
"""

CONVERSATION_TEXTS = f"""
SELECT conv_id, count(*)::INT AS n_turns,
       if(count(written) = count(*), '<|begin_of_text|>' || string_agg(written, '' ORDER BY turn), NULL) AS text
FROM (SELECT conv_id, turn, {turn("role", "text")} AS written FROM ({ORDERED_TURNS}))
GROUP BY conv_id
"""
