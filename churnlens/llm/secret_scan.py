"""Secret scanning in pure Spark SQL: detect known credential patterns and long tokens that pass randomness tests.

Spans are zero-based, end-exclusive code point offsets. One pass fits the randomness cutoffs and a second finds the
spans. No text is shuffled, and the cost per text is nearly linear regardless of how many secrets it contains.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.corpus import sanitized_text
from churnlens.llm.expressions import let, prefix_scan
from churnlens.llm.randomness import (
    assess_randomness,
    compute_rejection_cutoffs,
    looks_random,
)

SECRET_KINDS = ("assign", "access", "hex", "random")

# In order: a value of 12 or more characters assigned to a credential keyword, an access key id, a long hexadecimal
# string, and candidate tokens for the randomness tests.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 12
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
HEX_PATTERN = r"[0-9a-f]{16,}"
LONG_TOKEN_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

FALSE_DISCOVERY_RATE = 0.01

_RANKED_SPANS_TYPE = "array<struct<start: int, rank: int, end: int>>"
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of (kind, start, end) sorted by start, then `SECRET_KINDS`.

    Spans of the same kind never overlap; spans of different kinds may. ``false_discovery_rate`` is the tolerated
    fraction of tokens rejected as non-random that are actually random. A null or empty text has no spans.
    """
    return docs.select(
        "doc_id",
        _find_secret_spans(
            sanitized_text(), _fit_cutoffs(docs, false_discovery_rate)
        ).alias("spans"),
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each merged secret span in ``text`` with one placeholder, preserving all rows, columns and nulls."""
    secret_spans = _find_secret_spans(
        sanitized_text(), _fit_cutoffs(docs, false_discovery_rate)
    )
    redacted = let(
        secret_spans,
        lambda spans: F.when(
            F.size(spans) > 0, _redact_spans(sanitized_text(), spans, placeholder)
        ),
    )
    return docs.withColumn("text", F.coalesce(redacted, "text"))


def _fit_cutoffs(docs: DataFrame, false_discovery_rate: float) -> dict[str, int]:
    tokens = docs.select(
        F.explode(F.regexp_extract_all("text", F.lit(LONG_TOKEN_PATTERN), 0)).alias(
            "token"
        )
    )
    assessments = tokens.filter(_has_letter(F.col("token"))).select(
        F.inline(F.array(assess_randomness(F.col("token"))))
    )
    return compute_rejection_cutoffs(assessments, false_discovery_rate)


def _has_letter(token: Column) -> Column:
    return token.rlike("[A-Za-z]")


def _find_secret_spans(text: Column, cutoffs: dict[str, int]) -> Column:
    detectors = (
        (
            ASSIGNMENT_PATTERN,
            lambda match: F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS,
        ),
        (ACCESS_KEY_PATTERN, lambda match: F.lit(True)),
        (HEX_PATTERN, lambda match: F.lit(True)),
        (
            LONG_TOKEN_PATTERN,
            lambda match: _has_letter(match) & looks_random(match, cutoffs),
        ),
    )
    ranked_spans = let(
        text,
        lambda body: F.concat(
            *(
                _find_matches(body, rank, *detector)
                for rank, detector in enumerate(detectors)
            )
        ),
    )
    return F.transform(
        F.sort_array(ranked_spans),
        lambda span: F.struct(
            F.lit(list(SECRET_KINDS))[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )


def _find_matches(
    text: Column, rank: int, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of matches that satisfy ``predicate``. End offsets are prefix sums of gap and match lengths."""

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            operator.add,
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: F.when(
                predicate(match), F.struct(end - F.length(match), F.lit(rank), end)
            ),
        )
        return F.when(
            F.size(matches) > 0, F.array_compact(spans).cast(_RANKED_SPANS_TYPE)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), compute_spans)


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Join the gaps between spans with ``placeholder``. Fixed-width UTF-32 avoids rescanning the text per slice."""
    prev_max_ends = F.concat(
        F.array(F.lit(0)), prefix_scan(spans.getField("end"), F.greatest)
    )
    next_starts = F.concat(spans.getField("start"), F.array(F.length(text)))
    gaps = F.zip_with(
        prev_max_ends, next_starts, lambda start, end: F.array(start, end - start)
    )
    retained_gaps = F.filter(
        gaps, lambda gap, i: (gap[1] > 0) | (i == 0) | (i == F.size(spans))
    )

    def decode_gap(utf32_bytes: Column, gap: Column) -> Column:
        with_bom = F.concat(
            F.lit(_UTF32_BYTE_ORDER_MARK),
            F.substring(utf32_bytes, 4 * gap[0] + 1, 4 * gap[1]),
        )
        return F.decode(with_bom, "UTF-32")

    segments = let(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: F.transform(
            retained_gaps, lambda gap: decode_gap(utf32_bytes, gap)
        ),
    )
    return F.array_join(segments, placeholder)
