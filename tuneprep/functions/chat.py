"""Column expressions that render a row's ``messages``, an array of ``role`` and ``content`` structs, as text."""

from __future__ import annotations

import re
from dataclasses import fields

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    expr,
    flatten,
    instr,
    length,
    lit,
    split,
    transform,
    when,
)

from tuneprep.functions.sql import to_sql_literal
from tuneprep.settings import ASSISTANT, SYSTEM, USER, ChatTemplate

TEMPLATE_FIELDS = [field.name for field in fields(ChatTemplate)]

# Unicode whitespace plus the separators U+001C to U+001F. The highest such code point is U+3000.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)


def _parts(template: ChatTemplate | None) -> tuple[str, str, str]:
    """Return SQL expressions for the text prefix and for the header and body of a message ``m``."""
    exprs = {
        name: name if template is None else to_sql_literal(getattr(template, name))
        for name in TEMPLATE_FIELDS
    }
    header = f"concat({exprs['header_open']}, m.role, {exprs['header_close']})"
    body = f"""concat(
        if(m.role = '{SYSTEM}', coalesce({exprs["system_preamble"]}, ''), ''),
        if({exprs["trim_content"]}, btrim(m.content, {to_sql_literal(WHITE_SPACE)}), m.content),
        {exprs["turn_end"]})"""
    return exprs["begin_text"], header, body


def render_chat_text(template: ChatTemplate | None) -> Column:
    """Render the messages as one string. Any null role or content yields null, never a partial conversation.

    If ``template`` is None, each row's template is read from the ``TEMPLATE_FIELDS`` columns.
    """
    prefix, header, body = _parts(template)
    return expr(
        f"""
        CASE WHEN forall(messages, m -> m.role IS NOT NULL AND m.content IS NOT NULL)
             THEN concat({prefix}, array_join(transform(messages, m -> concat({header}, {body})), '')) END"""
    )


def assistant_mask_runs(template: ChatTemplate) -> Column:
    """Return the chat text's assistant-only loss mask as alternating masked and supervised run lengths.

    Lengths are in code points. They are derived from the messages, so chat markers in the content cannot shift them.
    """
    prefix, header, body = _parts(template)
    return expr(f"""
        array(length({prefix}), 0) || flatten(transform(messages, m ->
            if(m.role = '{ASSISTANT}',
               array(length({header}), length({body})),
               array(length({header}) + length({body}), 0))))""")


def header_search_mask_runs(template: ChatTemplate) -> Column:
    """Return the mask run lengths a trainer would find by searching the chat text for headers.

    Each supervised run starts after an assistant header and ends at the next user header.
    """
    user_header = template.header(USER)
    assistant_header = template.header(ASSISTANT)

    def get_run_lengths(section: Column) -> Column:
        position = instr(section, assistant_header)
        n_masked = when(position > 0, position - 1 + len(assistant_header)).otherwise(
            length(section)
        )
        return array(
            n_masked, length(section) - n_masked, lit(len(user_header)), lit(0)
        )

    return flatten(
        transform(
            split(render_chat_text(template), re.escape(user_header)), get_run_lengths
        )
    )
