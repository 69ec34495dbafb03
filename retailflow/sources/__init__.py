"""Readers, decoders and encoders for tables and topics."""

from retailflow.sources.decode import decode_purchases, split_rejects
from retailflow.sources.encode import purchase_json, pattern_json, reward_json
from retailflow.sources.tables import read_table, table_path
from retailflow.sources.topics import read_topic_stream, read_output, write_stream

__all__ = [
    "decode_purchases",
    "pattern_json",
    "purchase_json",
    "read_output",
    "read_table",
    "read_topic_stream",
    "reward_json",
    "split_rejects",
    "table_path",
    "write_stream",
]
