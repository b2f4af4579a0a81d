"""Secret scanning with regular expressions and randomness tests, using only built-in DataFrame functions.

Three regexes match secrets with a known format. Other keys are detected by their randomness. For each long token
the encoding is inferred, and its characters are tested for uniformity over that alphabet (chi-squared), for runs
above and below the midpoint, and for serial correlation. For a random token, the sum of the three statistics
follows a chi-squared distribution. For ordinary text, the sum grows with the token length. The p-value is the
probability that ordinary text of the same length looks at least as random, and the Benjamini-Hochberg procedure
controls the false discovery rate among the tokens of each document.

Null or empty text has no secrets. Rows are scanned independently, without a shuffle, so ids and duplicate rows
do not affect the result. An empty corpus yields an empty result, and texts are never truncated. Extra columns
are preserved regardless of name, unless an output column overwrites them.
"""

import math
import re
from collections.abc import Callable
from string import ascii_lowercase as lower
from string import ascii_uppercase as upper
from string import digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    ceil,
    coalesce,
    concat,
    exp,
    floor,
    get,
    instr,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    signum,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from platebook.llm.columns import let, text_or_empty

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
"""Tie-break order for secrets with the same start offset."""

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"

# Hexadecimal, Base32, Base36, Base62, and standard and URL-safe Base64. The first alphabet matching a token is used.
_ALPHABETS = (
    digits + lower[:6],
    digits + upper[:6],
    upper + digits[2:8],
    digits + lower,
    digits + upper,
    digits + upper + lower,
    upper + lower + digits + "+/",
    upper + lower + digits + "-_",
)
_BINS = 7
_DEGREES_OF_FREEDOM = (_BINS - 1) + 1 + 1
# Approximate growth of the statistic per character of an identifier or path, relative to its mean for random tokens.
_TEXT_STATISTIC_GROWTH = 0.2
# A token whose tail probability under randomness is below this threshold counts as structured, regardless of length.
_IMPLAUSIBLE = 1e-5


def with_secrets(
    docs: DataFrame, min_length: int = 16, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Add a ``secrets`` array with each secret's ``kind``, ``start`` and exclusive ``end``, sorted by start.

    Offsets are in code points. ``assign`` is a password, secret, token or API key assignment, ``access`` an access
    key id, ``hex`` a long hexadecimal number, and ``random`` a token of at least ``min_length`` characters that
    passed the randomness tests. Secrets of different kinds may overlap.
    """

    def scan(text: Column) -> Column:
        matches_by_kind = (
            F.filter(
                _find_matches(text, _ASSIGNMENT_PATTERN), _has_min_assigned_length
            ),
            _find_matches(text, _ACCESS_KEY_PATTERN),
            _find_matches(text, _HEX_PATTERN),
            _filter_significant_matches(
                _find_matches(text, f"[A-Za-z0-9+/_-]{{{min_length},}}"),
                false_discovery_rate,
            ),
        )
        sorted_spans = sort_array(
            concat(
                *(_to_spans(matches, i) for i, matches in enumerate(matches_by_kind))
            )
        )
        return transform(sorted_spans, lambda span: span["secret"])

    return docs.withColumn("secrets", let(text_or_empty(), scan))


def _has_min_assigned_length(match: Column) -> Column:
    return (
        length(regexp_extract(match["token"], _ASSIGNMENT_PATTERN, 2))
        >= _MIN_ASSIGNED_LENGTH
    )


def _to_spans(matches: Column, kind_index: int) -> Column:
    """Convert each match to a struct of its sort keys followed by the ``secret``."""

    def to_span(match: Column) -> Column:
        start = (match["end"] - length(match["token"])).alias("start")
        secret = struct(
            lit(KINDS[kind_index]).alias("kind"), start, match["end"].alias("end")
        )
        return struct(start, lit(kind_index).alias("order"), secret.alias("secret"))

    return transform(matches, to_span)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``token`` and ``end`` offset, computed as the cumulative length of matches and gaps."""

    def add_end_offsets(tokens: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, F.size(tokens))
        ends = let(
            zip_with(gaps, tokens, lambda gap, token: length(gap) + length(token)),
            _prefix_sums,
        )
        matches = zip_with(
            tokens,
            ends,
            lambda token, end: struct(token.alias("token"), end.alias("end")),
        )
        return when(F.size(tokens) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums, doubling the stride on each pass to avoid quadratic work on texts with many matches."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            sums, lambda value, i: value + coalesce(get(sums, i - stride), lit(0))
        )

    return aggregate(sequence(lit(0), floor(log2(F.size(values)))), values, scan_step)


def _filter_significant_matches(matches: Column, fdr: float) -> Column:
    """Keep matches that are significantly more random than text, using the Benjamini-Hochberg procedure.

    Tokens with only digits or only single-case letters are treated as numbers or words and are not tested.
    """

    def is_encoded(match: Column) -> Column:
        return (
            sum(
                match["token"].rlike(f"[{chars}]").cast("int")
                for chars in (digits, lower, upper)
            )
            > 1
        )

    def apply_benjamini_hochberg(scored: Column) -> Column:
        passing = F.filter(
            sort_array(scored["p"]),
            lambda p, rank: p <= fdr * (rank + 1) / F.size(scored),
        )
        return let(
            array_max(passing),
            lambda cutoff: F.filter(scored, lambda match: match["p"] <= cutoff),
        )

    encoded = F.filter(matches, is_encoded)
    return let(
        transform(
            encoded, lambda match: match.withField("p", _token_p_value(match["token"]))
        ),
        apply_benjamini_hochberg,
    )


def _token_p_value(token: Column) -> Column:
    """Return the probability that ordinary text of the same length has a statistic no larger than ``token``'s."""

    def compute_p_value(statistic: Column) -> Column:
        p_value = _chi_squared_cdf(
            statistic / (1 + _TEXT_STATISTIC_GROWTH * length(token))
        )
        return when(_chi_squared_cdf(statistic) < 1 - _IMPLAUSIBLE, p_value).otherwise(
            1.0
        )

    def compute_statistic(alphabet: Column) -> Column:
        size = length(alphabet)
        tests = (_uniformity_statistic, _runs_statistic, _serial_correlation)
        char_indices = transform(
            split(token, ""), lambda char: instr(alphabet, char) - 1
        )
        return let(
            char_indices, lambda values: sum(test(values, size) for test in tests)
        )

    matching_alphabets = (
        when(token.rlike(f"^[{re.escape(alphabet)}]*+$"), alphabet)
        for alphabet in _ALPHABETS
    )
    return let(let(coalesce(*matching_alphabets), compute_statistic), compute_p_value)


def _uniformity_statistic(values: Column, size: Column) -> Column:
    """Compute Pearson's chi-squared statistic, using few enough alphabet bins that short tokens populate them."""

    def bin_term(bin_index: Column) -> Column:
        low = ceil(bin_index * size / _BINS)
        high = ceil((bin_index + 1) * size / _BINS)
        expected = F.size(values) * (high - low) / size
        return (
            F.pow(
                F.size(F.filter(values, lambda value: (low <= value) & (value < high)))
                - expected,
                2,
            )
            / expected
        )

    return _array_sum(sequence(lit(0), lit(_BINS - 1)), bin_term)


def _runs_statistic(values: Column, size: Column) -> Column:
    """Return the squared z-score of the number of runs in the lower and upper halves of the alphabet."""
    return _neighbour_statistic(values, lambda value: signum(2 * value + 1 - size))


def _serial_correlation(values: Column, size: Column) -> Column:
    """Return the squared z-score of the lag-1 autocorrelation."""
    return _neighbour_statistic(
        values, lambda value: (2 * value + 1 - size) / sqrt((size * size - 1) / 3)
    )


def _neighbour_statistic(
    values: Column, standardise: Callable[[Column], Column]
) -> Column:
    num_pairs = F.size(values) - 1
    product_sum = _array_sum(
        sequence(lit(1), num_pairs),
        lambda i: standardise(values[i - 1]) * standardise(values[i]),
    )
    return F.pow(product_sum, 2) / num_pairs


def _chi_squared_cdf(statistic: Column) -> Column:
    """Evaluate the chi-squared CDF, which reduces to a finite sum for even degrees of freedom."""
    terms = (
        F.pow(statistic / 2, power) / math.factorial(power)
        for power in range(_DEGREES_OF_FREEDOM // 2)
    )
    return 1 - exp(-statistic / 2) * sum(terms)


def _array_sum(values: Column, term: Callable[[Column], Column]) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + term(value))
