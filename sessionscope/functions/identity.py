"""Stable 16-hex identities of developers and projects."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionscope.functions.text import strip_ws


def sha16(text: Column) -> Column:
    """First 16 lower-case hex digits of SHA-256 over the UTF-8 bytes of the stripped text."""
    return F.substring(F.sha2(strip_ws(text), 256), 1, 16)


def project_id(remote_url: Column, path: Column) -> Column:
    """Project id from the remote URL, or from the working-directory path when there is none."""
    return sha16(F.coalesce(F.nullif(strip_ws(remote_url), F.lit("")), path))


def sha16_text(text: str) -> str:
    """Driver-side twin of :func:`sha16`, for ids given as parameters."""
    stripped = text.strip()
    if not stripped:
        raise ValueError("empty identity text")
    return hashlib.sha256(stripped.encode("utf-8")).hexdigest()[:16]
