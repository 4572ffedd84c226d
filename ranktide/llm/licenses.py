"""Detect license notices in text by matching templates of their required wording."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ranktide.llm.batches import counts_to_offsets, lists_by_row, records, make_text_udf
from ranktide.llm.templates import Automata
from ranktide.llm.words import SPLIT_ON_PUNCTUATION_LOWER, Words, interval_mask


class License(NamedTuple):
    """A license ``label`` and the ``template`` that detects it, in the syntax of :mod:`ranktide.llm.templates`."""

    label: str
    template: str


# Common license families, matched by name only.
FAMILIES = (
    License("mit", "MIT License"),
    License("apache", "Apache License"),
    License("gpl", "General Public License"),
)

_LICENSED_UNDER = (
    "(licensed|released|distributed|published|available) under [the terms of] [the]"
)
_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: [<bullet:1>] Redistributions of source code must retain the above copyright notice,
    this list of conditions and the following disclaimer. [<bullet:1>] Redistributions in binary form must reproduce
    the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""


def _gnu_license(label: str, name: str, version: str) -> License:
    publisher_clause = "[as published by the Free Software Foundation] [either]"
    return License(
        label,
        f"under [the terms of] [the] GNU {name} {publisher_clause} (version {version}|v{version})",
    )


# Standard notices and opening clauses of specific licenses.
NOTICES = (
    License("mit-notice", f"{_LICENSED_UNDER} MIT (License|Licence)"),
    License(
        "mit-text",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of <work:10> to deal in the
        <work:2> without restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, [sublicense,] and/or sell copies""",
    ),
    License(
        "apache-2.0",
        f"{_LICENSED_UNDER} Apache [Software] (License|Licence) ([Version] 2.0|v2 [.0])",
    ),
    _gnu_license("gpl-2.0", "General Public License", "2"),
    _gnu_license("gpl-3.0", "General Public License", "3"),
    _gnu_license("lgpl-2.1", "(Lesser|Library) General Public License", "2.1"),
    _gnu_license("lgpl-3.0", "Lesser General Public License", "3"),
    _gnu_license("agpl-3.0", "Affero General Public License", "3"),
    License(
        "mpl-2.0",
        f"(subject to the terms of the|{_LICENSED_UNDER}) Mozilla Public License [v|version] 2.0",
    ),
    License("bsd-2-clause", f"{_BSD} This software is provided"),
    License(
        "bsd-3-clause",
        f"""{_BSD} [<bullet:1>] Neither the name of <holder:12> nor the names of <its:3> may be used to endorse or
        promote products derived from this software without specific prior written permission.""",
    ),
    License(
        "isc",
        """Permission to use, copy, modify, and [/or] distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    License(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    License("cc0-1.0", "CC0 1.0 [Universal]"),
    License("cc-by-4.0", "(Creative Commons Attribution|CC BY) 4.0 [International]"),
    License(
        "cc-by-sa-4.0",
        "(Creative Commons Attribution (ShareAlike|Share Alike)|CC BY-SA) 4.0 [International]",
    ),
    License(
        "cc-by-nc-4.0",
        "(Creative Commons Attribution (NonCommercial|Non Commercial)|CC BY-NC) 4.0",
    ),
    License("all-rights-reserved", "All rights reserved"),
)


def scan_licenses(
    docs: DataFrame, licenses: Sequence[License] = FAMILIES + NOTICES
) -> DataFrame:
    """Scan each row for license notices and return its ``doc_id``, ``n_words``, ``matches`` and ``coverage``.

    A match has a ``label``, ``start`` and ``end`` (zero-based word offsets, end exclusive). Only the longest match per
    template and start offset is returned, ordered by template, then start. Coverage is the fraction of words inside
    any match. Words are runs of ASCII letters, digits and characters of any other script, with A to Z lowercased.

    Texts are never truncated; a null or empty text has no words, no matches and coverage 0. Rows are scanned
    independently, without a shuffle, so ids may be null or duplicated. Empty input returns an empty DataFrame.
    """
    scan_udf = make_text_udf(
        partial(
            _scan,
            Automata([entry.template for entry in licenses]),
            [entry.label for entry in licenses],
        ),
        "n_words long, matches array<struct<label: string, start: long, end: long>>, coverage double",
    )
    return docs.select(
        "doc_id", scan_udf(col("text").cast("string")).alias("scan")
    ).select("doc_id", "scan.*")


def _scan(automata: Automata, labels: list[str], texts: pa.Array) -> pa.Array:
    words = Words.split(texts, SPLIT_ON_PUNCTUATION_LOWER)
    hits = automata.search(words)
    row_offsets = words.bounds[hits.row]
    covered_cumsum = counts_to_offsets(
        interval_mask(len(words), row_offsets + hits.start, row_offsets + hits.end)
    )
    matches = records(
        label=pa.array(labels, pa.string()).take(hits.template),
        start=hits.start,
        end=hits.end,
    )
    return records(
        n_words=words.counts,
        matches=lists_by_row(hits.row, len(texts), matches),
        coverage=np.diff(covered_cumsum[words.bounds]) / np.maximum(words.counts, 1),
    )
