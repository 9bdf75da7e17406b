"""Column expressions shared by the jobs; all run inside the JVM."""

from tempest.functions.payload import REJECT_REASONS, parse_payload_columns
from tempest.functions.text import format_temp, java_split, split_tokens

__all__ = ["REJECT_REASONS", "format_temp", "java_split", "parse_payload_columns", "split_tokens"]
