"""URL allowlist and blocklist filtering that scales to many millions of rules without shuffling the pages."""

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from ranktide.llm.batches import group_start_mask, records
from ranktide.llm.digest_arrays import ABSENT, SHARD_BYTES, DigestTable, publish_table

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRules:
    """A lookup table of URL rules, keyed by concatenated host and path.

    ``shapes`` holds the rules' distinct (host label count, path length) pairs. Each URL needs only one lookup per
    shape.
    """

    table: DigestTable
    shapes: list[list[int]]
    digest: Callable[[Column], Column]

    @classmethod
    def publish(
        cls,
        rules: DataFrame,
        digest: Callable[[Column], Column] = xxhash64,
        shard_bytes: int = SHARD_BYTES,
    ) -> "UrlRules":
        """Build the lookup table from a DataFrame with ``verdict``, ``host`` and ``path`` columns.

        A null or empty path matches every URL on the host; other paths get a leading slash if it is missing. When
        two rules differ only in verdict, ``block`` takes precedence. Rules with a missing host or an unknown
        verdict are ignored.
        """
        path = regexp_replace(
            coalesce(col("path").cast("string"), lit("")), "^(?=[^/])", "/"
        )
        rules = rules.where(
            col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
        ).select(
            _lower_ascii(col("host")).alias("host"),
            path.alias("path"),
            (col("verdict") == BLOCK).alias("blocks"),
        )
        entries = rules.groupBy(concat("host", "path").alias("key")).agg(
            F.max("blocks").alias("value")
        )
        shapes = rules.agg(
            collect_set(array(array_size(split("host", r"\.")), length("path")))
        ).first()[0]
        return cls(publish_table(entries, digest, shard_bytes), sorted(shapes), digest)

    def longest_fit(self, host: Column, path: Column) -> Column:
        """Return the longest matching ``rule`` and whether it ``blocks`` the URL. Both are null if no rule matches."""
        table = self.table

        @arrow_udf("rule string, blocks boolean")
        def probe(candidates: pa.Array) -> pa.Array:
            return _longest_match(table, candidates)

        def build_lookup_key(shape: Column) -> Column:
            key = concat(
                call_function("substring_index", host, lit("."), -shape[0]),
                left(path, shape[1]),
            )
            return struct(key.alias("key"), self.digest(key).alias("digest"))

        return probe(
            transform(lit(self.shapes).cast("array<array<int>>"), build_lookup_key)
        )


def classify_urls(pages: DataFrame, rules: UrlRules, default: str = ALLOW) -> DataFrame:
    """Classify each page by ``url``, returning ``page_id``, ``host``, ``path``, the matched ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    runs from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest rule wins,
    with ties going to the longer host. If no rule matches, the verdict is ``default``. Rows are classified
    independently, so ids may be null or duplicated. Empty input returns an empty result.
    """

    def extract_part(group: int) -> Column:
        return regexp_extract(
            coalesce(col("url").cast("string"), lit("")),
            "://([^/?#]*+)([^?#]*+)",
            group,
        )

    parsed = pages.select(
        "page_id",
        _lower_ascii(extract_part(1)).alias("host"),
        extract_part(2).alias("path"),
    )
    with_rule = parsed.withColumn("fit", rules.longest_fit(col("host"), col("path")))
    verdict = (
        when(col("fit.blocks"), BLOCK)
        .when(~col("fit.blocks"), ALLOW)
        .otherwise(default)
    )
    return with_rule.select(
        "page_id", "host", "path", "fit.rule", verdict.alias("verdict")
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _longest_match(table: DigestTable, candidates: pa.ListArray) -> pa.Array:
    """Return the rule for each row's longest candidate key found in the table. Ties go to the last candidate."""
    keys, digests = candidates.flatten().flatten()
    values = table.look_up(keys, digests.to_numpy())
    hits = np.flatnonzero(values != ABSENT)
    rows = np.repeat(np.arange(len(candidates)), candidates.value_lengths().to_numpy())[
        hits
    ]
    order = np.lexsort((pc.utf8_length(keys.take(hits)).to_numpy(), rows))[::-1]
    longest = order[group_start_mask(rows[order])]

    match_indices = np.full(len(candidates), ABSENT)
    match_indices[rows[longest]] = hits[longest]
    match_indices = pa.array(match_indices, mask=match_indices == ABSENT)
    return records(
        rule=keys.take(match_indices), blocks=pa.array(values == 1).take(match_indices)
    )
