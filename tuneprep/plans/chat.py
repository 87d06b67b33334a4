"""Plans that convert pairs, requests and conversations into a model's chat format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tuneprep.operators import chat, conversations
from tuneprep.plans.inputs import InputTables
from tuneprep.settings import SYSTEM_PROMPT


def training_messages(
    spark: SparkSession, data_dir: str, system_prompt: str = SYSTEM_PROMPT
) -> DataFrame:
    """Convert each pair into system, user and assistant messages."""
    pairs = InputTables(spark, data_dir).table("qa_pairs")
    return chat.with_training_messages(pairs, system_prompt).select(
        "example_id", "split", "messages"
    )


def prompt_messages(
    spark: SparkSession, data_dir: str, system_prompt: str = SYSTEM_PROMPT
) -> DataFrame:
    """Convert each request into system and user messages."""
    return chat.prompt_messages(
        InputTables(spark, data_dir).requests(), system_prompt
    ).select("request_id", "messages")


def render_training_text(
    spark: SparkSession, data_dir: str, system_prompt: str = SYSTEM_PROMPT
) -> DataFrame:
    """Render each pair as chat-formatted training text."""
    return chat.render_training_text(
        training_messages(spark, data_dir, system_prompt)
    ).drop("messages")


def render_generation_prompt(
    spark: SparkSession, data_dir: str, system_prompt: str = SYSTEM_PROMPT
) -> DataFrame:
    """Render each request as a generation prompt ending with the assistant header."""
    return chat.render_generation_prompt(
        prompt_messages(spark, data_dir, system_prompt)
    ).drop("messages")


def render_with_templates(
    spark: SparkSession, data_dir: str, system_prompt: str = SYSTEM_PROMPT
) -> DataFrame:
    """Render each pair with every stored chat template."""
    templates = InputTables(spark, data_dir).table("chat_templates")
    rendered = chat.render_with_templates(
        training_messages(spark, data_dir, system_prompt), templates
    )
    return rendered.select("template_name", "example_id", "text")


def render_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations with any number of turns as training text."""
    return conversations.render_conversations(
        InputTables(spark, data_dir).table("conversations")
    )
