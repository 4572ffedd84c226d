"""Detect and redact secrets in text: matches of fixed patterns, and long tokens indistinguishable from random strings.

Every long token is run through the tests in :mod:`ranktide.llm.randomness`. Rejecting the null hypothesis that a token
is random marks it as safe, so a false discovery leaks a secret. The Benjamini-Hochberg procedure keeps the expected
fraction of false discoveries among safe tokens below a configured rate. It is applied separately to each encoding and
length band, because the tests gain power with length and ordinary words are short: a threshold suited to them
would wrongly mark long keys as safe.

Only DataFrame expressions are used; no Python runs on the executors, and document text is never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    exp,
    explode,
    floor,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    struct,
)

from ranktide.functions.arrays import let
from ranktide.llm.randomness import ENCODINGS, infer_encoding, log_p_random
from ranktide.llm.spans import MASK, Detector, sort_by_start, find_spans, redact

RANDOM = "random"

_ASSIGNMENT = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)"""

DETECTORS = (
    Detector(
        "assign",
        _ASSIGNMENT,
        lambda match: length(regexp_extract(match, _ASSIGNMENT, 1)) >= 6,
    ),
    Detector(
        "access", "AKIA[A-Z0-9]++", lambda match: length(match) >= 20, hint="AKIA"
    ),
    Detector("hex", "[0-9a-f]{24,}+"),
)

# P-values are rounded up to e ** (-grade / _GRADES_PER_NAT) so a small histogram can replace a full sort.
_GRADES_PER_NAT = 16
_MAX_GRADE = 1_000
_LENGTH_BANDS = 32


@dataclass(frozen=True)
class SecretRules:
    """Settings for random-token detection.

    Tokens of at least ``min_length`` characters are tested. ``false_discovery_rate`` bounds the expected fraction
    of tokens marked safe that are actually random.
    """

    min_length: int = 20
    false_discovery_rate: float = 0.01


def find_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Return each row's ``doc_id``, its fixed-pattern spans as ``known``, and all detected ``spans``.

    ``spans`` also includes spans of kind ``random``. Both arrays are sorted by start offset, then in ``DETECTORS``
    order. Texts are scanned in full regardless of length; null or empty texts have no spans. IDs may be null or
    duplicated, and tokens are deduplicated before computing thresholds. Empty input returns an empty result.
    """
    text = col("text").cast("string")
    random_spans = _fit_random_token_detector(docs, rules).find(text)
    spans_df = docs.select(
        "doc_id",
        sort_by_start(find_spans(text, DETECTORS)).alias("known"),
        random_spans.alias("random"),
    )
    return spans_df.select(
        "doc_id", "known", sort_by_start(concat("known", "random")).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), mask: str = MASK
) -> DataFrame:
    """Replace each :func:`find_secrets` span in ``text`` with ``mask``. All rows are kept, and null text stays null."""
    text = col("text").cast("string")
    return docs.withColumn(
        "text",
        redact(
            text,
            find_spans(text, [*DETECTORS, _fit_random_token_detector(docs, rules)]),
            mask,
        ),
    )


def _fit_random_token_detector(docs: DataFrame, rules: SecretRules) -> Detector:
    """Fit thresholds on the distinct tokens in ``docs`` and return a detector for tokens that may be random."""
    pattern = f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{rules.min_length},}}+"
    tokens = docs.select(
        explode(regexp_extract_all("text", lit(pattern), 0)).alias("token")
    ).distinct()
    token_grades = tokens.select(_grade_token(col("token")).alias("result")).select(
        "result.*"
    )
    thresholds = dict(
        compute_fdr_thresholds(token_grades, rules.false_discovery_rate).collect()
    )
    threshold_array = lit(
        [
            thresholds.get(stratum, _MAX_GRADE)
            for stratum in range(len(ENCODINGS) * _LENGTH_BANDS)
        ]
    )
    return Detector(
        RANDOM,
        pattern,
        lambda token: let(
            _grade_token(token),
            lambda result: result["grade"] < threshold_array[result["stratum"]],
        ),
    )


def compute_fdr_thresholds(token_grades: DataFrame, fdr: float) -> DataFrame:
    """Return the lowest significant ``grade`` under Benjamini-Hochberg for each ``stratum`` with any discoveries."""
    stratum_window = Window.partitionBy("stratum")
    cumulative_fraction = F.sum("count").over(
        stratum_window.orderBy(desc("grade"))
    ) / F.sum("count").over(stratum_window)
    return (
        token_grades.groupBy("stratum", "grade")
        .count()
        .withColumn("share", cumulative_fraction)
        .where(exp(-col("grade") / _GRADES_PER_NAT) <= fdr * col("share"))
        .groupBy("stratum")
        .agg(F.min("grade").alias("grade"))
    )


def _grade_token(token: Column) -> Column:
    """Return a struct of the token's ``stratum`` (encoding and log2 length band) and ``grade`` (quantized -log p)."""

    def build_result(encoding: Column) -> Column:
        stratum = encoding * _LENGTH_BANDS + floor(log2(length(token)))
        grade = least(
            floor(-_GRADES_PER_NAT * log_p_random(token, encoding)), lit(_MAX_GRADE)
        )
        return struct(stratum.cast("int").alias("stratum"), grade.alias("grade"))

    return let(infer_encoding(token), build_result)
