"""Batch jobs over chat logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyframe.operators.delivery import build_message_feed
from tallyframe.sinks.files import overwrite_table


def write_feed(messages: DataFrame, sessions: DataFrame, output: str) -> DataFrame:
    """Write the chat lines delivered to each connection, overwriting any existing output."""
    return overwrite_table(build_message_feed(messages, sessions), output)
