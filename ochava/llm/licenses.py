"""Detect license notices in text using only DataFrame operations.

In addition to matching a few exact phrases, the scan joins text blocks with notice templates on
*containment*: the fraction of a template's distinct words present in a block. Blocks overlap by the
length of the longest template, so a notice always fits in one block regardless of line wrapping.

The join is exact. With words sorted by ascending corpus frequency, a match must share one of the
template's first few words (prefix filter), have enough words in total (length filter), and have
enough words remaining after the first shared one (positional filter; Xiao et al., 2008).
"""

import math
import re
from collections import Counter
from collections.abc import Mapping
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ochava.llm.frames import nested_literal, store, workspace

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Maps each exact phrase (matched as consecutive words) to its label.
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Maps standard license notice text to its license family. Matching ignores word order, so
# templates must differ from each other by more than one common word (e.g. "mit").
LICENSE_TEMPLATES = {
    "GNU Affero General Public License": "agpl",
    "Licensed under the Apache License, Version 2.0": "apache",
    "Released under the Apache License": "apache",
    "SPDX-License-Identifier: Apache-2.0": "apache",
    "under the BSD License": "bsd",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "Creative Commons Attribution License": "cc-by",
    "Licensed under CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Licensed under CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 1.0 Universal": "cc0",
    "This work is licensed under the GNU General Public License, version": "gpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU General Public License": "gpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted": "isc",
    "GNU Lesser General Public License": "lgpl",
    "This project is licensed under the MIT License": "mit",
    "MIT License. Copyright (c)": "mit",
    "Released under the MIT License": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "No part of this publication may be reproduced without prior written permission": "reserved",
    "This is free and unencumbered software released into the public domain": "unlicense",
}

_PREFIX_INDEX_SCHEMA = "array<struct<token: int, place: int, tokens: array<int>, needed: int, label: string>>"


def _tokenize(text: str) -> list[str]:
    words = re.findall(WORD_PATTERN, text.encode().lower().decode())
    if not words:
        raise ValueError(f"the phrase or template {text!r} has no words")
    return words


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return the ``start`` and ``label`` of every phrase occurrence."""
    patterns = [
        {"words": _tokenize(phrase), "label": label}
        for phrase, label in phrases.items()
    ]
    first_words = [phrase["words"][0] for phrase in patterns]
    patterns = nested_literal(
        patterns, "array<struct<words: array<string>, label: string>>"
    )

    def match_phrases_at(start: Column) -> Column:
        matches = F.filter(
            patterns, lambda p: F.slice(words, start + 1, F.size(p.words)) == p.words
        )
        return F.transform(
            matches,
            lambda p: F.struct(
                start.cast("long").alias("start"), p.label.alias("label")
            ),
        )

    starts = F.array_compact(
        F.transform(words, lambda word, i: F.when(word.isin(first_words), i))
    )
    return F.flatten(F.transform(starts, match_phrases_at))


def _chunk_template_words(words: Column, vocabulary: list[str], stride: int) -> Column:
    """Return the distinct template words in each chunk of ``stride`` words.

    Other words are dropped because they cannot contribute to the overlap.
    """

    def build_chunk(start: Column) -> Column:
        return F.array_distinct(
            F.filter(F.slice(words, start, stride), lambda w: w.isin(vocabulary))
        )

    return F.transform(
        F.sequence(F.lit(1), F.size(words) + 1, F.lit(stride)), build_chunk
    )


def _build_prefix_index(
    templates: Mapping[str, str], words_by_freq_desc: list[str], threshold: Fraction
) -> list[dict]:
    """Build one index row per template prefix token. Rarer words get lower token IDs."""
    rows = []
    for template, label in templates.items():
        tokens = sorted(
            {-1 - words_by_freq_desc.index(word) for word in _tokenize(template)}
        )
        min_overlap = math.ceil(threshold * len(tokens))
        rows += [
            {
                "token": token,
                "place": pos,
                "tokens": tokens,
                "needed": min_overlap,
                "label": label,
            }
            for pos, token in enumerate(tokens[: len(tokens) - min_overlap + 1])
        ]
    return rows


def _containment_join(
    texts: DataFrame,
    templates: Mapping[str, str],
    vocabulary: list[str],
    threshold: Fraction,
) -> DataFrame:
    """Join each ``block`` (two adjacent chunks) to the ``label`` of every template it contains."""
    word_counts = texts.select(F.explode(F.flatten("strips"))).groupBy("col").count()
    frequency = Counter(dict(word_counts.collect()))
    words_by_freq_desc = sorted(vocabulary, key=lambda word: -frequency[word])
    rows = _build_prefix_index(templates, words_by_freq_desc, threshold)
    index = texts.sparkSession.range(1).select(
        F.inline(nested_literal(rows, _PREFIX_INDEX_SCHEMA))
    )

    order = nested_literal(words_by_freq_desc, "array<string>")
    empty_array = nested_literal([], "array<string>")

    def build_block(chunk: Column, i: Column) -> Column:
        words = F.array_union(chunk, F.coalesce(F.get("strips", i + 1), empty_array))
        return F.sort_array(
            F.transform(words, lambda w: -F.array_position(order, w).cast("int"))
        )

    blocks = texts.select(
        "serial",
        F.posexplode(F.transform("strips", build_block)).alias("block", "held"),
    )
    probes = blocks.select("*", F.posexplode("held").alias("rank", "token"))
    max_overlap = F.least(
        F.size("held") - F.col("rank"), F.size("tokens") - F.col("place")
    )
    overlap = F.array_intersect("tokens", "held")
    return (
        probes.join(F.broadcast(index), "token")
        .where((F.size("held") >= F.col("needed")) & (max_overlap >= F.col("needed")))
        # Verify each candidate pair only on its first shared token to avoid duplicate matches.
        .where(
            (F.get(overlap, 0) == F.col("token")) & (F.size(overlap) >= F.col("needed"))
        )
        .select(
            "serial",
            "block",
            "label",
            (F.size(overlap) / F.size("tokens")).alias("containment"),
        )
    )


def _summarize_findings(scanned: DataFrame) -> DataFrame:
    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    max_containment = F.coalesce(F.array_max("matches.containment"), F.lit(0.0))
    return scanned.withColumn("matches", F.coalesce("matches", F.array())).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"),
        F.array_max("places.start").alias("last_word"),
        format_labels(F.col("places.label")).alias("base_labels"),
        format_labels(F.concat("places.label", "matches.label")).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(max_containment).alias("score"),
        "matches",
    )


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return one row of license findings per input row, using only ``doc_id`` and ``text``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Word positions
    are zero-based. ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe exact
    matches of ``phrases``. ``matches`` lists each block that contains a template, identified by its
    ``start`` word. ``labels`` combines phrase and template labels. ``score`` is 1 if a phrase
    matches, otherwise the highest containment, or 0 if nothing matches.

    Null text is treated as empty and has no findings. Null and duplicate IDs are preserved.
    """
    exact_threshold = Fraction(str(threshold))
    if not templates or not 0 < exact_threshold <= 1:
        raise ValueError(
            "there must be a template, and a threshold above 0 and at most 1"
        )
    tokenized_templates = [_tokenize(template) for template in templates]
    vocabulary = sorted({word for words in tokenized_templates for word in words})
    stride = max(map(len, tokenized_templates))

    lowercased = F.translate(
        F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase
    )
    tokenized_docs = docs.select(
        "doc_id",
        F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    features = tokenized_docs.select(
        F.monotonically_increasing_id().alias("serial"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        _find_phrase_positions(F.col("words"), phrases).alias("places"),
        _chunk_template_words(F.col("words"), vocabulary, stride).alias("strips"),
    )
    with workspace() as materialize:
        texts = materialize(features)
        start = (F.col("block").cast("long") * stride).alias("start")
        match = F.struct(start, "label", "containment")
        matches = _containment_join(
            texts, templates, vocabulary, exact_threshold
        ).groupBy("serial")
        matches = matches.agg(F.sort_array(F.collect_set(match)).alias("matches"))
        return store(_summarize_findings(texts.join(matches, "serial", "left")))
