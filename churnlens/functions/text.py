"""String expressions for formatting labels and previews and extracting confidence scores from drafts."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dashboard colour for each severity and display label for each alert type.
SEVERITY_MARKERS = {
    "critical": "red",
    "high": "orange",
    "medium": "yellow",
    "low": "green",
}
DEFAULT_MARKER = "white"
TYPE_LABELS = {
    "silent_churn": "Silent Churn",
    "incident": "Incident",
    "support": "Support Tickets",
}

# Regex for the confidence percentage in a draft, and the default fraction used when there is no match.
CONFIDENCE_PATTERN = r"(?i)confidence[:\s]+(\d+)"
DEFAULT_CONFIDENCE = 0.75


def format_template(template: str, **values: Column) -> Column:
    """Render a ``str.format`` template from columns. Fields missing from ``values`` are treated as column names.

    Values are inserted verbatim, and nulls render as empty strings.
    """
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field:
            parts.append(
                (values[field] if field in values else F.col(field)).cast("string")
            )
    return F.concat_ws("", *parts)


def map_with_default(
    key: Column, mapping: Mapping[str, Column | str], default: Column | str | None
) -> Column:
    """Look up ``key`` in ``mapping`` by exact string match, falling back to ``default``."""
    (first_key, first_value), *remaining_entries = mapping.items()
    case_expr = F.when(key == first_key, first_value)
    for entry_key, entry_value in remaining_entries:
        case_expr = case_expr.when(key == entry_key, entry_value)
    return case_expr.otherwise(default)


def severity_marker(severity: Column) -> Column:
    return map_with_default(severity, SEVERITY_MARKERS, DEFAULT_MARKER)


def type_label(alert_type: Column) -> Column:
    return map_with_default(alert_type, TYPE_LABELS, alert_type)


def money_label(amount: Column) -> Column:
    """Format an amount as currency, e.g. ``$12,500.00`` or ``$-125.00``, regardless of locale."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def underscores_to_spaces(text: Column) -> Column:
    return F.translate(text, "_", " ")


def title_case(text: Column) -> Column:
    """Capitalise each sequence of letters. ``initcap`` alone treats only spaces as word boundaries."""
    words = F.split(text, r"(?<=\P{L})(?=\p{L})")
    return F.array_join(F.transform(words, lambda word: F.initcap(word)), "")


def preview(text: Column, max_chars: int) -> Column:
    """Truncate text to ``max_chars`` characters for display. An ellipsis is always appended."""
    return F.concat_ws("", F.substring(text, 1, max_chars), F.lit("..."))


def extract_confidence(draft: Column) -> Column:
    """Extract the first integer directly after the word "confidence", or null if absent. The value is not clamped."""
    return F.regexp_extract(draft, CONFIDENCE_PATTERN, 1).try_cast("double")


def confidence_or_default(percentage: Column) -> Column:
    """Convert a confidence percentage to a fraction, returning ``DEFAULT_CONFIDENCE`` if it is null."""
    return F.coalesce(percentage / 100, F.lit(DEFAULT_CONFIDENCE))
