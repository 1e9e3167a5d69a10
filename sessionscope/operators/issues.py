"""Filed issues: the dedup corpus, body sections, comparison texts and rendered bodies."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionscope.functions.text import strip_ws
from sessionscope.sources.transcripts import parse_as_of

ISSUE_LABEL = "improvement-by-agent"
SYMPTOM_HEADING = "## Симптом"
FIX_HEADING = "## Fix"
EXAMPLES_HEADING = "## Examples"
FOLLOWUP_COMMAND = "/start-task"


def corpus(issues: DataFrame, as_of: str, closed_days: int = 30, label: str = ISSUE_LABEL) -> DataFrame:
    """Open issues carrying ``label`` plus issues closed at or after ``as_of - closed_days``.

    One filter covers both parts, so a row is listed once; an unparsable or missing
    ``closedAt`` never qualifies. No cap.
    """
    cutoff = F.lit(parse_as_of(as_of) - timedelta(days=closed_days))
    open_labelled = (F.col("state") == "open") & F.array_contains("labels", label)
    recently_closed = (F.col("state") == "closed") & (F.try_to_timestamp("closedAt") >= cutoff)
    return issues.where(F.coalesce(open_labelled, F.lit(False)) | F.coalesce(recently_closed, F.lit(False)))


def section(body: Column, heading: str, limit: int = 1000) -> Column:
    """Text under ``heading`` up to the next ``\\n##`` or the end, stripped and cut; '' if absent."""
    pattern = "(?s)" + heading.replace(" ", "\\ ") + "\\s+(.+?)(?=\\n##|\\z)"
    return F.substring(strip_ws(F.regexp_extract(F.coalesce(body, F.lit("")), pattern, 1)), 1, limit)


def sections(issues: DataFrame) -> DataFrame:
    """Symptom and fix sections of every issue body."""
    return issues.select("number", section(F.col("body"), SYMPTOM_HEADING).alias("symptom"),
                         section(F.col("body"), FIX_HEADING).alias("fix"))


def comparison_text(issues: DataFrame) -> DataFrame:
    """``title. symptom`` of every issue, title as stored."""
    return issues.select("number", F.concat(F.coalesce("title", F.lit("")), F.lit(". "),
                                            section(F.col("body"), SYMPTOM_HEADING)).alias("text"))


def followup(title: Column, symptom: Column, fix: Column, command: str) -> Column:
    """A prompt that asks a coding agent to confirm a pattern and only then to change anything."""
    return F.concat(
        F.lit(f"{command} "), title, F.lit("\n\n- Симптом: "), symptom, F.lit("\n- Предлагаемая правка: "), fix,
        F.lit("\n\nFind the files that the symptom names and check that the pattern still occurs there. "
              "Make the change only if it does; otherwise say what you found.\n"))


def render_body(title: Column, symptom: Column, severity: Column, source: Column, frequency: Column,
                taxonomy: Column, fix: Column, quotes: Column, examples: Column,
                pattern_id: Column, command: str = FOLLOWUP_COMMAND) -> Column:
    """Markdown issue body: symptom, severity, fix, quotes, sessions, follow-up task and a pattern-id line.

    The symptom and fix sections use the headings :func:`section` reads back.
    """
    title, symptom, fix = (F.coalesce(text, F.lit("")) for text in (title, symptom, fix))
    none = F.array().cast("array<string>")
    evidence = F.concat(F.transform(F.coalesce(quotes, none), lambda q: F.concat(F.lit("\n> "), q)),
                        F.transform(F.coalesce(examples, none), lambda s: F.concat(F.lit("\n- `"), s, F.lit("`"))))
    return F.concat(
        F.lit(SYMPTOM_HEADING + "\n"), symptom,
        F.lit("\n\nSeverity: "), F.coalesce(severity, F.lit("")),
        F.lit("\nSource: "), F.coalesce(source, F.lit("")),
        F.lit(", frequency: "), F.coalesce(frequency.cast("string"), F.lit("0")),
        F.lit("\nTaxonomy: "), F.coalesce(F.nullif(taxonomy, F.lit("")), F.lit("N/A")),
        F.lit("\n\n" + FIX_HEADING + "\n"), fix,
        F.lit("\n\n" + EXAMPLES_HEADING), F.array_join(evidence, ""),
        F.lit("\n\n"), followup(title, symptom, fix, command),
        F.lit("\n<!-- pattern_id: "), pattern_id, F.lit(" -->"),
    )
