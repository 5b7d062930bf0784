"""Detect license notices by exact phrase matching and by template containment in text blocks."""

import re
import string
from collections.abc import Mapping

from pyspark.sql import DataFrame

from salesmart.functions.expressions import aggregate, listed, literal
from salesmart.llm.containment import containment_join, template_tokens
from salesmart.llm.corpus import TEXT_EXPR, ascii_lower, extract_words
from salesmart.session import materialize

LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Blocks end at a blank line or a line that ends a sentence, so wrapped lines stay together.
BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"
CONTAINMENT_THRESHOLD = 0.9

# Phrases mapped to license labels. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Standard license notices and excerpts from license texts, mapped to license labels.
TEMPLATES = {
    "Released under the MIT License": "mit",
    "Licensed under the MIT License": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "SPDX-License-Identifier: Apache-2.0": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted": "isc",
    "under the GNU General Public License, version 2": "gpl-2",
    "under the GNU General Public License, version 3": "gpl-3",
    "under the GNU Lesser General Public License": "lgpl",
    "under the GNU Affero General Public License": "agpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial License": "cc-by-nc",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike License": "cc-by-sa",
    "CC0 1.0 Universal Public Domain Dedication": "cc0",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "All rights reserved": "all-rights-reserved",
}


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return one row per input row, with the licenses detected in its full text.

    Matching is ASCII case-insensitive. Besides ``doc_id``, the output has:

    - ``n_words``: the number of words in the text.
    - ``n_phrases``: the number of occurrences of ``phrases``.
    - ``first_word``, ``last_word``: the 0-based word offsets at which the first and last phrase
      matches start, or null if there are none.
    - ``phrase_labels``: the labels of the matched phrases.
    - ``labels``: the sorted union of phrase and template labels.
    - ``score``: 1 if a phrase matches, otherwise the highest containment in ``matches``, or 0.
    - ``matches``: each ``block`` (0-based) that contains at least a ``threshold`` fraction of a
      template's distinct words, with its ``label`` and ``containment``. A notice that also contains
      a shorter template gets both labels.

    Null texts are treated as empty. Duplicate rows and rows with null ids each produce an output
    row, and other columns are ignored.
    """
    token_sets = [set(_tokenize(template)) for template in templates]
    if not token_sets or not all(token_sets) or not all(map(_tokenize, phrases)):
        raise ValueError(
            "there must be a template, and every template and phrase needs a word"
        )
    block_words_expr = extract_words("block", LICENSE_WORD_PATTERN)
    blocks_expr = f"transform(split({ascii_lower(TEXT_EXPR)}, {literal(BLOCK_END_PATTERN)}), block -> {block_words_expr})"
    scanned = (
        docs.selectExpr("doc_id", f"{blocks_expr} AS blocks")
        .selectExpr("doc_id", "blocks", "flatten(blocks) AS words")
        .selectExpr(
            "monotonically_increasing_id() AS row",
            "doc_id",
            "CAST(size(words) AS bigint) AS n_words",
            f"{_phrase_matches_expr(phrases)} AS places",
            f"transform(blocks, block -> {template_tokens('block', token_sets)}) AS blocks",
        )
    )
    scanned = materialize(scanned, "scanned")

    pairs = containment_join(
        scanned.selectExpr("row", "posexplode(blocks) AS (block, tokens)"),
        token_sets,
        threshold,
    )
    label_expr = f"array({listed(map(literal, templates.values()))})[template]"
    match_expr = f"struct(block, {label_expr} AS label, containment)"
    template_matches = aggregate(
        pairs, ["row"], found=f"sort_array(collect_set({match_expr}))"
    )
    return scanned.join(template_matches, "row", "left").selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(places) AS bigint) AS n_phrases",
        "array_min(places.start) AS first_word",
        "array_max(places.start) AS last_word",
        "sort_array(array_distinct(places.label)) AS phrase_labels",
        "sort_array(array_union(places.label, coalesce(found.label, array()))) AS labels",
        "if(size(places) > 0, 1D, coalesce(array_max(found.containment), 0D)) AS score",
        "coalesce(found, array()) AS matches",
    )


def _tokenize(wording: str) -> list[str]:
    lowered = wording.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(LICENSE_WORD_PATTERN, lowered)


def _phrase_matches_expr(phrases: Mapping[str, str]) -> str:
    """Build a SQL expression for the ``start`` and ``label`` of each phrase match in ``words``."""
    match_arrays = ["CAST(array() AS array<struct<start: bigint, label: string>>)"]
    for phrase, label in phrases.items():
        word_literals = list(map(literal, _tokenize(phrase)))
        has_all_words = " AND ".join(
            f"array_contains(words, {word})" for word in word_literals
        )
        is_consecutive = " AND ".join(
            f"get(words, at + {i}) = {word}" for i, word in enumerate(word_literals)
        )
        starts_expr = f"filter(sequence(0, size(words) - 1), at -> {is_consecutive})"
        match_expr = f"struct(CAST(at AS bigint) AS start, {literal(label)} AS label)"
        match_arrays.append(
            f"if({has_all_words}, transform({starts_expr}, at -> {match_expr}), array())"
        )
    return f"concat({listed(match_arrays)})"
