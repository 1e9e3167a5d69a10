"""Spark-native analytics over coding-agent session transcripts.

The library reads a lake of JSONL transcript lines, turns them into typed events and
content blocks, computes per-session metrics, ranks sessions, renders prompt tables for
an external language model, ingests the model's answers, clusters and merges findings,
deduplicates them against filed issues, redacts secrets and writes an issue outbox.
Every step is a DataFrame transformation planned by Catalyst.
"""

from sessionscope.session import build_session, checkpoint_root
from sessionscope.tables import read_table

__all__ = ["build_session", "checkpoint_root", "read_table"]
