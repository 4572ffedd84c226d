"""Detect and redact personal data (PII) using fixed regex patterns and identifiers bootstrapped from context.

Matches of the fixed patterns are *seeds*. The one or two words before a seed are a *cue*, such as "card number". Trust
scores propagate over a bipartite graph of cues and identifiers: a cue scores the fraction of all its occurrences that
are followed by trusted identifiers, and an identifier takes the score of its best cue. For example, once "contact me"
is known to precede addresses, it can identify a username, which may in turn support a cue such as "skype". See
Agichtein and Gravano, "Snowball", DL 2000, and Pantel and Pennacchiotti, "Espresso", ACL 2006.

This module uses only DataFrame expressions; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    forall,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from ranktide.functions.arrays import let
from ranktide.llm.bitmaps import filter_by_bitmap
from ranktide.llm.spans import MASK, Detector, as_spans, find_spans, matches, redact
from ranktide.llm.tables import document_key
from ranktide.operators.skew import join_summary
from ranktide.sources.folders import SharedPath
from ranktide.sources.workspace import materialize, scratch_folder

CONTEXTUAL = "contextual"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    """Check that ``value`` has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        )

    def is_valid(digits: Column) -> Column:
        terms = transform(split(reverse(digits), "").cast("array<int>"), luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, x: acc + x)
        return when(length(digits).between(13, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), is_valid)


# Matches start only at the beginning of a character run or at the end of the previous match, and possessive quantifiers
# prevent backtracking. This does not change the results, but avoids quadratic time and stack overflows on long runs.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
    ),
    Detector(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address, hint="."
    ),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
        hint="+",
    ),
)

# Candidate identifiers: groups of digits, or a token containing a digit or an at sign.
_IDENTIFIER = (
    r"(?<![A-Za-z0-9@+._%/-])"
    r"(?:[+(]?[0-9]++(?:[ ().-]{1,2}+[0-9]++(?![A-Za-z@]))++"
    r"|(?=[A-Za-z+._%/-]*+[0-9@])[A-Za-z0-9@+]++(?:[._%/-]++[A-Za-z0-9@+]++)*+)"
)
_MIN_IDENTIFIER_LENGTH = 6
_WORD = r"\p{L}++"


@dataclass(frozen=True)
class BootstrapSettings:
    """A cue is trusted if it reaches ``min_confidence`` and precedes ``min_support`` distinct trusted identifiers."""

    iterations: int = 3
    min_confidence: float = 0.5
    min_support: int = 3


def find_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, its fixed-pattern spans (``known``) and its bootstrapped spans (``discovered``).

    Known spans are ordered by ``DETECTORS``, then start. Discovered spans have kind ``contextual``, are ordered by
    start, and cover every mention of an identifier that follows a trusted cue anywhere in the corpus. Texts are never
    truncated; a null or empty text has no spans. Ids may be null or duplicated. Duplicate rows add to occurrence
    counts but not to support. Empty input returns an empty DataFrame.
    """
    return _with_spans(docs, col("doc_id"), settings)


def redact_personal_data(
    docs: DataFrame, settings: BootstrapSettings = BootstrapSettings(), mask: str = MASK
) -> DataFrame:
    """Replace each :func:`find_personal_data` span in ``text`` with ``mask``. Keeps all rows; null text stays null."""
    redacted_text = redact(
        col("row.text").cast("string"), concat("known", "discovered"), mask
    )
    annotated = _with_spans(docs, struct("*").alias("row"), settings)
    return annotated.select(
        col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def _with_spans(
    docs: DataFrame, passthrough_col: Column, settings: BootstrapSettings
) -> DataFrame:
    texts = docs.select("doc_id", col("text").cast("string"))
    with scratch_folder(docs.sparkSession, "personal-data") as scratch:
        mentions = materialize(_extract_mentions(texts), scratch)
        non_seeds = (
            _bootstrap_trusted_identifiers(mentions, texts, settings, scratch)
            .where(~col("seed"))
            .select("value")
        )
        spans = sort_array(collect_set(struct("start", "end")))
        doc_spans = materialize(
            join_summary(mentions, non_seeds, ["value"])
            .groupBy("key")
            .agg(spans.alias("places"))
        )

    text = col("text").cast("string")
    known = when(_may_have_identifiers(text), find_spans(text, DETECTORS)).otherwise(
        array()
    )
    rows = docs.select(
        passthrough_col, document_key().alias("key"), known.alias("known")
    )
    discovered = as_spans(coalesce("places", array()), CONTEXTUAL)
    return (
        join_summary(rows, doc_spans, ["key"], "left")
        .withColumn("discovered", discovered)
        .drop("key", "places")
    )


def _may_have_identifiers(text: Column) -> Column:
    return text.rlike("[0-9@]")


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD), 0)


def _hash_cues(previous_word: Column, word: Column) -> Column:
    """Hash the unigram and bigram cues ending in ``word``, using a placeholder if ``previous_word`` is null."""
    return array(xxhash64(word), xxhash64(word, coalesce(previous_word, lit(" "))))


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return every candidate identifier with its document ``key``, offsets, ``cues`` and ``seed`` flag."""

    def hash_trailing_cues(words: Column) -> Column:
        cues = _hash_cues(
            try_element_at(words, lit(-2)), try_element_at(words, lit(-1))
        )
        return when(array_size(words) > 0, cues)

    text = col("text")
    return (
        texts.where(_may_have_identifiers(text))
        .withColumn("key", document_key())
        .select("key", inline(matches(text, _IDENTIFIER)))
        .where(length("value") >= _MIN_IDENTIFIER_LENGTH)
        .withColumn("seed", array_size(find_spans(col("value"), DETECTORS)) > 0)
        .withColumn("cues", let(_extract_words(col("before")), hash_trailing_cues))
        .drop("before")
    )


def _count_cue_occurrences(texts: DataFrame, cues: DataFrame) -> DataFrame:
    """Count the occurrences of each of ``cues`` across the corpus, regardless of what follows it."""
    bigrams = let(
        _extract_words(col("text")),
        lambda words: arrays_zip(
            array_prepend(words, None).alias("previous"), words.alias("word")
        ),
    )
    words = texts.select(inline(bigrams).alias("previous", "word")).where(
        col("word").isNotNull()
    )
    corpus_cues = words.select(
        explode(_hash_cues(col("previous"), col("word"))).alias("cue")
    )
    return (
        filter_by_bitmap(corpus_cues, cues, "cue")
        .groupBy("cue")
        .agg(count("*").alias("occurrences"))
    )


def _bootstrap_trusted_identifiers(
    mentions: DataFrame,
    texts: DataFrame,
    settings: BootstrapSettings,
    scratch: SharedPath,
) -> DataFrame:
    """Return ``value``, ``trust`` and ``seed`` for the seeds and for the identifiers that follow trusted cues."""
    edges = (
        mentions.select(explode("cues").alias("cue"), "value")
        .groupBy("cue", "value")
        .count()
    )
    edges = materialize(edges, scratch)
    candidate_cues = (
        edges.groupBy("cue").count().where(col("count") >= settings.min_support)
    )
    occurrences = materialize(_count_cue_occurrences(texts, candidate_cues), scratch)

    seeds = materialize(
        mentions.where("seed")
        .select("value", lit(1.0).alias("trust"), "seed")
        .distinct(),
        scratch,
    )
    trusted = seeds
    for _ in range(settings.iterations):
        # Smooth the denominator by one so that a rare cue cannot reach full confidence.
        cues = (
            join_summary(edges, trusted, ["value"])
            .groupBy("cue")
            .agg(
                F.sum(col("count") * col("trust")).alias("evidence"),
                count("*").alias("support"),
            )
            .join(occurrences, "cue")
            .withColumn("trust", col("evidence") / (col("occurrences") + 1))
            .where(
                (col("trust") >= settings.min_confidence)
                & (col("support") >= settings.min_support)
            )
        )
        cues = materialize(cues.select("cue", "trust"), scratch)
        if cues.isEmpty():
            break
        inferred = join_summary(edges, cues, ["cue"]).select(
            "value", "trust", lit(False).alias("seed")
        )
        agg_exprs = F.max("trust").alias("trust"), F.max("seed").alias("seed")
        trusted = materialize(
            seeds.union(inferred).groupBy("value").agg(*agg_exprs), scratch
        )
    return trusted
