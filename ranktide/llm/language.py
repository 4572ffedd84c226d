"""Language identification: assign each text the language whose PPM model compresses it best."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from ranktide.llm.batches import chunk_slices, map_batches, records, make_text_udf
from ranktide.llm.ppm import MAX_ORDER, Coder, ContextTree, byte_grams, gram_mask
from ranktide.sources.workspace import materialize, scratch_folder

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000


@dataclass(frozen=True)
class LanguageModel:
    """A trained model's sorted ``languages`` and their ``coder``, which is None if there was no training data."""

    languages: tuple[str, ...]
    coder: Coder | None

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang``, ``score`` and ``bits_per_byte`` for the full, untruncated ``text``.

        The score is the language's posterior probability under a uniform prior; ties go to the language that
        sorts first. Text that is null or has no letters is labelled ``und``, with score 0 and a null code length.
        The same applies to every text if the model has no languages.
        """
        unknown = struct(
            lit(UNDETERMINED).alias("lang"),
            lit(0.0).alias("score"),
            lit(None).cast("double").alias("bits_per_byte"),
        )
        if self.coder is None:
            return unknown
        predict_udf = make_text_udf(
            self._best, "lang string, score double, bits_per_byte double"
        )
        return when(_has_letter(text), predict_udf(text.cast("string"))).otherwise(
            unknown
        )

    def _best(self, texts: pa.Array) -> pa.Array:
        bits = self.coder.code_lengths(texts)
        min_bits = bits.min(axis=1)
        return records(
            lang=pa.array(self.languages).take(bits.argmin(axis=1)),
            score=1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            bits_per_byte=min_bits
            / np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 1),
        )


def train_language_model(
    docs: DataFrame,
    order: int = 4,
    sample_bytes: int = 16_000_000,
    max_grams: int = 2_000_000,
) -> LanguageModel:
    """Train a context tree of depth ``order`` for each ``lang`` in ``docs``.

    A language with more than ``sample_bytes`` of text is downsampled to about that size by hash-sampling whole
    documents. Each tree is pruned to its most frequent n-grams so that the model, which is sent to every task,
    has at most ``max_grams``. Rows with a null ``lang`` or no letters in their text are ignored; duplicate rows
    are counted each time.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    spark = docs.sparkSession
    labelled = docs.select(
        "doc_id", col("text").cast("string"), col("lang").cast("string")
    )
    labelled = labelled.where(col("lang").isNotNull() & _has_letter(col("text")))
    sizes = sorted(
        labelled.groupBy("lang")
        .agg(F.sum(octet_length("text")))
        .take(MAX_LANGUAGES + 1)
    )
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it is no column of language labels"
        )
    if not sizes:
        return LanguageModel((), None)

    languages, byte_counts = zip(*sizes)
    lang_lookup = spark.createDataFrame(
        pa.table({"lang": languages, "bytes": byte_counts, "tree": range(len(sizes))})
    )
    sample = labelled.join(broadcast(lang_lookup), "lang").where(
        pmod(xxhash64("doc_id", "text"), "bytes") < sample_bytes
    )
    with scratch_folder(spark, "languages") as scratch:
        gram_counts = materialize(
            _count_grams(sample.select("tree", "text"), order), scratch
        )
        top_grams = (
            _most_frequent_grams(gram_counts, max_grams // len(languages))
            .toArrow()
            .sort_by([("seen", "descending")])
        )

    tree_ids, depths, grams, counts = (
        top_grams[name].to_numpy() for name in ("tree", "depth", "gram", "seen")
    )
    trees = []
    for tree_id in range(len(languages)):
        tree_rows = np.flatnonzero(tree_ids == tree_id)
        rows_by_depth = (
            tree_rows[depths[tree_rows] == depth] for depth in range(order + 1)
        )
        trees.append(
            ContextTree([(grams[rows], counts[rows]) for rows in rows_by_depth])
        )
    return LanguageModel(languages, Coder(trees, order, grams[depths == order]))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the :meth:`LanguageModel.predict` fields for every row, even with null or duplicate ids."""
    return docs.select("doc_id", model.predict(col("text")).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_identified_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows written in one of the model's languages, unchanged.

    A text is rejected if it is null or has no letters, if no language reaches ``min_score``, or if even the best
    one needs more than ``max_bits_per_byte`` (by default, more than the uncompressed text). A model with no
    languages applies only the first check. Each row is evaluated independently.
    """
    if model.coder is None:
        return docs.where(_has_letter(col("text")))
    prediction = model.predict(col("text"))
    return docs.where(
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _count_grams(sample: DataFrame, order: int) -> DataFrame:
    """Count the occurrences (``seen``) of each ``gram`` per ``tree`` and context ``depth``."""
    max_order_counts = map_batches(
        sample, partial(_count_in_batches, order), "tree long, gram long, seen long"
    )
    grams_by_depth = array(
        *(col("gram").bitwiseAND(gram_mask(depth)) for depth in range(order + 1))
    )
    grams = max_order_counts.select(
        "tree", posexplode(grams_by_depth).alias("depth", "gram"), "seen"
    )
    return grams.groupBy("tree", "depth", "gram").agg(F.sum("seen").alias("seen"))


def _count_in_batches(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tree_ids = batch["tree"].to_numpy()
        for tree_id in np.unique(tree_ids):
            texts = batch["text"].filter(tree_ids == tree_id)
            chunk_counts = (
                np.unique(byte_grams(texts[chunk], order)[0], return_counts=True)
                for chunk in chunk_slices(texts)
            )
            grams, counts = map(np.concatenate, zip(*chunk_counts))
            grams, inverse = np.unique(grams, return_inverse=True)
            counts = np.bincount(inverse, counts).astype(np.int64)
            yield pa.record_batch(
                {"tree": np.full(len(grams), tree_id), "gram": grams, "seen": counts}
            )


def _most_frequent_grams(counts: DataFrame, limit: int) -> DataFrame:
    """Keep at most ``limit`` n-grams per tree using a count cutoff, which also retains their lower-order forms."""
    binned = counts.withColumn("grade", floor(4 * log2("seen")))
    descending_window = Window.partitionBy("tree").orderBy(desc("grade"))
    cutoffs = (
        binned.groupBy("tree", "grade")
        .count()
        .withColumn("grams", F.sum("count").over(descending_window))
        .where(col("grams") <= limit)
        .groupBy("tree")
        .agg(F.min("grade").alias("lowest"))
    )
    return (
        binned.join(broadcast(cutoffs), "tree")
        .where(col("grade") >= col("lowest"))
        .select(counts.columns)
    )
