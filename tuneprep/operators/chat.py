"""Build chat messages from questions and answers and render them as text, entirely in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit

from tuneprep.functions.chat import TEMPLATE_FIELDS, render_chat_text
from tuneprep.functions.sql import with_formulas
from tuneprep.operators.relational import cross_join_variants
from tuneprep.settings import (
    ASSISTANT,
    DEFAULT_TEMPLATE,
    SYSTEM,
    SYSTEM_PROMPT,
    USER,
    ChatTemplate,
)


def _with_messages(
    df: DataFrame, system_prompt: str | Column, content_cols: dict[str, str]
) -> DataFrame:
    turns = {SYSTEM: "_system", **content_cols}
    messages = ", ".join(
        f"struct('{role}' AS role, `{column}` AS content)"
        for role, column in turns.items()
    )
    return with_formulas(
        df.withColumn("_system", lit(system_prompt)), messages=f"array({messages})"
    ).drop("_system")


def with_training_messages(
    pairs: DataFrame, system_prompt: str | Column = SYSTEM_PROMPT
) -> DataFrame:
    """Add ``messages``: the system prompt, ``instruction`` from the user and ``output`` from the assistant."""
    return _with_messages(
        pairs, system_prompt, {USER: "instruction", ASSISTANT: "output"}
    )


def prompt_messages(
    df: DataFrame, system_prompt: str | Column = SYSTEM_PROMPT, question: str = "prompt"
) -> DataFrame:
    """Add ``messages``: the system prompt and the user's question."""
    return _with_messages(df, system_prompt, {USER: question})


def render_training_text(
    df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Render ``messages`` into a ``text`` column, which is null if any message is incomplete."""
    return df.withColumn("text", render_chat_text(template))


def render_generation_prompt(
    df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Render ``messages`` into a ``text`` column, appending an assistant header for the model to continue from."""
    return df.withColumn(
        "text", concat(render_chat_text(template), lit(template.header(ASSISTANT)))
    )


def render_with_templates(df: DataFrame, templates: DataFrame) -> DataFrame:
    """Cross join with ``templates`` and render ``messages`` with each one, adding ``template_name`` and ``text``."""
    joined_df = cross_join_variants(
        df, templates.select("template_name", *TEMPLATE_FIELDS)
    )
    return joined_df.withColumn("text", render_chat_text(None)).drop(*TEMPLATE_FIELDS)
