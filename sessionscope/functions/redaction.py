"""Secret and e-mail redaction as column expressions.

Entities are matched case-insensitively and replaced by ``<NAME>``. A match contained in
another entity's match yields to the outer one: every secret's characters fit inside an
e-mail local part, and a JWT or model key can hold a code-host token or cloud key, so
replacing the possible containers first leaves nothing of the contained match behind.
No replacement text contains another entity's pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entity names and their patterns, outer entities first (the replacement order).
ENTITIES: list[tuple[str, str]] = [
    ("EMAIL_ADDRESS", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"),
    ("JWT", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    ("ANTHROPIC_KEY", r"sk-ant-[A-Za-z0-9_-]{30,}"),
    ("GH_PAT", r"(ghp|gh_pat|gho|ghu|ghs|ghr)_[A-Za-z0-9_]{20,}"),
    ("GCS_HMAC", r"GOOG1E[A-Z0-9]{56,}"),
    ("AWS_KEY", r"AKIA[A-Z0-9]{16}"),
]


# Literal text every match of an entity contains, lower-cased (matching is case-insensitive).
ANCHORS: dict[str, list[str]] = {
    "EMAIL_ADDRESS": ["@"],
    "JWT": ["eyj"],
    "ANTHROPIC_KEY": ["sk-ant-"],
    "GH_PAT": ["ghp_", "gh_pat_", "gho_", "ghu_", "ghs_", "ghr_"],
    "GCS_HMAC": ["goog1e"],
    "AWS_KEY": ["akia"],
}


def _ci(pattern: str) -> str:
    return "(?i)" + pattern


def may_hold(text: Column, entities: list[tuple[str, str]] = ENTITIES) -> Column:
    """False when the text holds none of the entities' anchors, so no pattern can match.

    A few substring tests on the lower-cased text are far cheaper than the patterns; most
    texts hold no anchor and skip every regular expression.
    """
    lowered = F.lower(text)
    anchors = [a for name, _ in entities for a in ANCHORS[name]]
    test = F.lit(False)
    for anchor in anchors:
        test = test | lowered.contains(anchor)
    return F.coalesce(test, F.lit(False))


def redact(text: Column, entities: list[tuple[str, str]] = ENTITIES) -> Column:
    """Replace every entity match by ``<NAME>``; NULL and empty texts stay as they are."""
    out = text
    for name, pattern in entities:
        out = F.regexp_replace(out, _ci(pattern), f"<{name}>")
    return F.when(may_hold(text, entities), out).otherwise(text)


def match_count(text: Column, pattern: str) -> Column:
    """Non-overlapping matches of one entity, left to right, on the original text."""
    return F.coalesce(F.regexp_count(text, F.lit(_ci(pattern))), F.lit(0))


def entity_counts(text: Column, entities: list[tuple[str, str]] = ENTITIES) -> dict[str, Column]:
    """Per-entity raw match counts of a text (nested matches count for each entity)."""
    return {name: F.when(may_hold(text, [(name, pattern)]), match_count(text, pattern)).otherwise(F.lit(0))
            for name, pattern in entities}
