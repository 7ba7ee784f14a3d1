"""Statistical tests, in pure Spark SQL, of whether a token was drawn at random from its alphabet.

A generated key passes the tests; a long word or identifier fails them. The null hypothesis is that a token is
random, so the Benjamini-Hochberg procedure controls the fraction of rejected tokens that were actually random.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.expressions import let

# Each encoding's alphabet, narrowest first, and whether a token must contain a digit to match it. A single-case word
# has no digits, so it is tested against both cases plus digits, and fails. Punctuation comes last, next to the
# lowercase letters; otherwise hyphens between words would compensate for the missing digits.
ENCODINGS = {
    "hex_lower": (digits + "abcdef", True),
    "hex_upper": (digits + "ABCDEF", True),
    "base32": ("234567" + ascii_uppercase, True),
    "base36_lower": (digits + ascii_lowercase, True),
    "base36_upper": (digits + ascii_uppercase, True),
    "base62": (digits + ascii_uppercase + ascii_lowercase, False),
    "base64": (digits + ascii_uppercase + ascii_lowercase + "+/", False),
    "base64_url": (digits + ascii_uppercase + ascii_lowercase + "-_", False),
    "mixed": (digits + ascii_uppercase + ascii_lowercase + "+/-_", False),
}

# Evidence against randomness is the Phred-scaled p-value, floor(-10 log10(p)), capped at this value.
MAX_EVIDENCE = 300
_EXPECTED_PER_CELL = 4

# Abramowitz and Stegun 26.2.17: the normal tail is the density times this polynomial in 1 / (1 + scale * z).
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def assess_randomness(token: Column) -> Column:
    """Return a token's ``stratum`` (encoding and length bucket) and the ``evidence`` that it is not random."""
    alphabets = F.create_map(
        *(
            F.lit(part)
            for name, (alphabet, _) in ENCODINGS.items()
            for part in (name, alphabet)
        )
    )

    def assess_with_encoding(encoding: Column) -> Column:
        p_value = let(
            F.array_sort(p_values(token, alphabets[encoding])), _simes_p_value
        )
        evidence = F.floor(
            -10 * F.log10(F.greatest(p_value, F.lit(10 ** (-MAX_EVIDENCE / 10))))
        )
        length_bucket = F.floor(2 * F.log2(F.length(token)))
        return F.struct(
            F.concat_ws("/", encoding, length_bucket).alias("stratum"),
            evidence.alias("evidence"),
        )

    return let(infer_encoding(token), assess_with_encoding)


def infer_encoding(token: Column) -> Column:
    """Return the name of the narrowest encoding that matches the token."""
    candidates = (
        F.when(
            token.rlike(
                rf"\A{'(?=.*[0-9])' if needs_digit else ''}[{re.escape(alphabet)}]*+\z"
            ),
            name,
        )
        for name, (alphabet, needs_digit) in ENCODINGS.items()
    )
    return F.coalesce(*candidates)


def p_values(token: Column, alphabet: Column) -> Column:
    """Return the uniformity, runs and serial-correlation p-values for a token of at least eight characters."""
    size = F.length(alphabet)
    ranks = F.transform(
        F.split(token, ""), lambda symbol: F.position(symbol, alphabet) - 1
    )
    return let(
        ranks,
        lambda values: F.array(
            *(
                test(values, size)
                for test in (_uniformity_test, _runs_test, _serial_correlation_test)
            )
        ),
    )


def compute_rejection_cutoffs(
    assessments: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return each stratum's Benjamini-Hochberg cutoff: the minimum evidence to reject a token as non-random.

    The tests have less power on short tokens, so each stratum has its own cutoff. Tokens are first aggregated by
    evidence level, which leaves a few hundred rows per stratum regardless of corpus size.
    """
    stratum_window = Window.partitionBy("stratum")
    rank_fraction = F.sum("count").over(
        stratum_window.orderBy(F.desc("evidence"))
    ) / F.sum("count").over(stratum_window)
    levels = (
        assessments.groupBy("stratum", "evidence")
        .count()
        .withColumn("allowed", false_discovery_rate * rank_fraction)
    )
    significant_levels = levels.filter(
        F.pow(10, -F.col("evidence") / 10) <= F.col("allowed")
    )
    return dict(significant_levels.groupBy("stratum").agg(F.min("evidence")).collect())


def looks_random(token: Column, cutoffs: dict[str, int]) -> Column:
    """Return whether a token's evidence is below its stratum's cutoff, or true if the stratum has no cutoff."""
    cutoff_map = F.create_map(
        *(F.lit(part) for entry in cutoffs.items() for part in entry)
    ).cast("map<string, long>")
    return let(
        assess_randomness(token),
        lambda result: F.coalesce(
            result.evidence < cutoff_map[result.stratum], F.lit(True)
        ),
    )


def _uniformity_test(values: Column, size: Column) -> Column:
    """Run Pearson's chi-squared test. Adjacent symbols share a cell if the token is too short for one per symbol."""
    length = F.size(values)

    def compute_p_value(n_cells: Column) -> Column:
        def chi_squared_term(cell: Column) -> Column:
            low = F.floor(cell * size / n_cells)
            high = F.floor((cell + 1) * size / n_cells)
            expected = length * (high - low) / size
            observed = let(
                F.array(low, high),
                lambda edges: F.filter(
                    values, lambda v: (v >= edges[0]) & (v < edges[1])
                ),
            )
            return (F.size(observed) - expected) ** 2 / expected

        statistic = _sum_over_range(n_cells, chi_squared_term)
        # Wilson-Hilferty approximation: the cube root of a chi-squared variable is approximately normal.
        variance = 2 / (9 * (n_cells - 1))
        return _normal_tail(
            (F.cbrt(statistic / (n_cells - 1)) - 1 + variance) / F.sqrt(variance)
        )

    return let(
        F.least(size, (length / _EXPECTED_PER_CELL).cast("int")), compute_p_value
    )


def _runs_test(values: Column, size: Column) -> Column:
    """Test whether the token switches between the lower and upper half of its alphabet at the chance rate."""
    return _lag1_p_value(
        F.transform(values, lambda value: F.signum(value - (size - 1) / 2))
    )


def _serial_correlation_test(values: Column, size: Column) -> Column:
    """Test whether the alphabet indices of consecutive symbols are correlated."""
    return _lag1_p_value(
        F.transform(
            values,
            lambda value: (value - (size - 1) / 2) / F.sqrt((size * size - 1) / 12),
        )
    )


def _lag1_p_value(standardized: Column) -> Column:
    """Return the two-sided p-value of the lag-1 autocorrelation, assuming mean 0 and variance 1 under the null."""

    def compute_p_value(values: Column) -> Column:
        n_pairs = F.size(values) - 1
        total = _sum_over_range(n_pairs, lambda i: values[i] * values[i + 1])
        return 2 * _normal_tail(F.abs(total) / F.sqrt(n_pairs))

    return let(standardized, compute_p_value)


def _sum_over_range(count: Column, term: Callable[[Column], Column]) -> Column:
    return F.aggregate(
        F.sequence(F.lit(0), count - 1), F.lit(0.0), lambda acc, i: acc + term(i)
    )


def _normal_tail(z_score: Column) -> Column:
    def approximate_tail(z: Column) -> Column:
        t = 1 / (1 + _TAIL_SCALE * F.abs(z))
        polynomial = reduce(
            lambda acc, coefficient: (acc + coefficient) * t,
            reversed(_TAIL_COEFFICIENTS),
            F.lit(0.0),
        )
        return F.abs(
            (z < 0).cast("double") - polynomial * F.exp(-z * z / 2) / F.sqrt(2 * F.pi())
        )

    return let(z_score, approximate_tail)


def _simes_p_value(ascending: Column) -> Column:
    """Combine sorted p-values using Simes' method, which allows for correlated tests."""
    return F.array_min(
        F.transform(
            ascending, lambda p_value, rank: p_value * F.size(ascending) / (rank + 1)
        )
    )
