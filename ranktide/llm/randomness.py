"""Column expressions that test whether a token was drawn uniformly at random from its alphabet.

See Knuth, "The Art of Computer Programming", volume 2, section 3.3.2.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_size,
    cbrt,
    coalesce,
    greatest,
    least,
    length,
    lit,
    log,
    position,
    regexp_replace,
    signum,
    split,
    sqrt,
    transform,
    translate,
    try_divide,
    when,
)

from ranktide.functions.arrays import let

# Correlation between the runs test statistic and the serial correlation statistic for a random token.
_OVERLAP = 0.75


@dataclass(frozen=True)
class Encoding:
    """A token encoding. Tokens that match the ``fit`` regex are assumed to use ``alphabet``."""

    name: str
    fit: str
    alphabet: str


# The first match wins. A single-case token with no digits is far more likely to be a word than a key, so it is
# tested against the mixed-case alphabet.
ENCODINGS = (
    Encoding("hex", "[0-9a-f]++", "0123456789abcdef"),
    Encoding("upper hex", "[0-9A-F]++", "0123456789ABCDEF"),
    Encoding("base32", "[A-Z]*+[2-7][A-Z2-7]*+", string.ascii_uppercase + "234567"),
    Encoding(
        "base36", "[a-z]*+[0-9][0-9a-z]*+", string.digits + string.ascii_lowercase
    ),
    Encoding(
        "upper base36", "[A-Z]*+[0-9][0-9A-Z]*+", string.digits + string.ascii_uppercase
    ),
    Encoding(
        "base62",
        "[0-9A-Za-z]++",
        string.digits + string.ascii_uppercase + string.ascii_lowercase,
    ),
    Encoding(
        "base64",
        ".++",
        string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    ),
)


def infer_encoding(token: Column) -> Column:
    """Return the index of the first entry in ``ENCODINGS`` that matches the token."""
    return coalesce(
        *(
            when(token.rlike(f"^{encoding.fit}$"), i)
            for i, encoding in enumerate(ENCODINGS)
        )
    )


def log_p_random(token: Column, encoding: Column) -> Column:
    """Return the token's log p-value across all randomness tests, combined with Fisher's method."""

    def combine_tests(alphabet: Column) -> Column:
        characters = split(translate(token, "-_", "+/"), "")
        symbols = transform(
            characters, lambda character: position(character, alphabet) - 1
        )
        base = length(alphabet)
        neg_log_p = -let(
            symbols, lambda xs: _symbol_uniformity_test(xs, base) + _order(xs, base)
        ) - _character_class_test(token, alphabet)
        # Chi-squared log survival function, with two degrees of freedom for each of the four tests.
        return let(neg_log_p, lambda x: log(1 + x + x * x / 2 + x * x * x / 6) - x)

    return let(
        lit([encoding.alphabet for encoding in ENCODINGS])[encoding], combine_tests
    )


def _sum_terms(values: Column, term_fn: Callable) -> Column:
    return aggregate(transform(values, term_fn), lit(0.0), lambda acc, x: acc + x)


def _log_p_two_sided(z: Column) -> Column:
    """Return the log of a z-score's two-sided p-value, approximated to 0.3% (Borjesson and Sundberg, 1979)."""

    def approx_log_p(x: Column) -> Column:
        return (
            math.log(2 / math.pi) / 2
            - x * x / 2
            - log(0.661 * x + 0.339 * sqrt(x * x + 5.510))
        )

    return least(let(F.abs(z), approx_log_p), lit(0.0))


def _symbol_uniformity_test(symbols: Column, base: Column) -> Column:
    """Return the log p-value of a chi-squared test on symbol counts, using the Wilson-Hilferty approximation.

    The test is two-sided, so counts that are too uniform also fail.
    """
    n = array_size(symbols)
    sum_sq = _sum_terms(
        array_distinct(symbols),
        lambda x: array_size(F.filter(symbols, lambda s: s == x)) ** 2,
    )
    variance = 2 / (9 * (base - 1))
    return _log_p_two_sided(
        (cbrt((base * sum_sq / n - n) / (base - 1)) - 1 + variance) / sqrt(variance)
    )


def _character_class_test(token: Column, alphabet: Column) -> Column:
    """Return the log p-value of a chi-squared test on counts of lowercase, uppercase and other characters.

    In a short token, per-symbol counts are too sparse to reveal an imbalance between these classes.
    """
    terms = []
    for exclude_regex in "[^a-z]", "[^A-Z]", "[A-Za-z]":
        expected = (
            length(regexp_replace(alphabet, exclude_regex, ""))
            / length(alphabet)
            * length(token)
        )
        terms.append(
            try_divide(
                (length(regexp_replace(token, exclude_regex, "")) - expected) ** 2,
                expected,
            )
        )

    def compute_log_p(valid_terms: Column) -> Column:
        statistic = _sum_terms(valid_terms, lambda term: term)
        return when(array_size(valid_terms) == 3, -statistic / 2).otherwise(
            _log_p_two_sided(sqrt(statistic))
        )

    return let(array_compact(array(*terms)), compute_log_p)


def _serial_correlation(symbols: Column, score: Callable[[Column], Column]) -> Column:
    """Return the lag-1 autocorrelation of symbol scores as a z-score. ``score`` must have mean 0 and variance 1."""
    product_sum = _sum_terms(
        symbols,
        lambda x, i: when(i > 0, score(x) * score(symbols[i - 1])).otherwise(0.0),
    )
    return product_sum / sqrt(greatest(array_size(symbols) - 1, lit(1)))


def _order(symbols: Column, base: Column) -> Column:
    """Sum the log p-values of a serial correlation test and a runs test around the alphabet's midpoint.

    Fisher's method requires independent tests, so the runs test uses only the residual that serial correlation
    does not explain.
    """
    runs_z = _serial_correlation(symbols, lambda symbol: signum(2 * symbol + 1 - base))

    def sum_log_p(corr_z: Column) -> Column:
        return _log_p_two_sided(corr_z) + _log_p_two_sided(
            (runs_z - _OVERLAP * corr_z) / math.sqrt(1 - _OVERLAP**2)
        )

    return let(
        _serial_correlation(
            symbols, lambda x: (x - (base - 1) / 2) / sqrt((base * base - 1) / 12)
        ),
        sum_log_p,
    )
