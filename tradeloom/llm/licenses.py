"""Licence notices and identifier tags in documents, with the licence expressions behind the tags."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.arrow_text import text_bytes, text_slices
from tradeloom.sources.tables import read_table

# Notice phrases as words, and the label each one gives.
NOTICE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further notices that licences themselves carry; they add labels but are not counted as places.
MORE_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "all rights reserved": "proprietary",
}
TAG_PHRASE = "spdx license identifier"
TAG = re.compile(r"spdx-license-identifier\s*:\s*([^\r\n]*)", re.IGNORECASE)
EXPRESSION_PART = re.compile(r"\(|\)|[A-Za-z0-9][A-Za-z0-9.+:-]*")
# Word bytes: digits, a-z and everything beyond ASCII; A-Z count in lower case.
WORD_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isdigit() or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)
# How the identifiers of permissive licences begin.
PERMISSIVE = ("mit", "apache", "bsd", "isc", "cc0", "cc-by-4", "cc-by-3", "zlib", "unlicense")
OPERATORS = {"or": 1, "and": 2, "with": 3}


def read_expression(expression: str) -> tuple[set[str], bool]:
    """Licences named in an and/or/with expression, and whether it can be met with permissive ones alone.

    The expression is put into postfix order with an operator stack and then
    evaluated: `or` needs one side, `and` both, and `with` adds an exception,
    which never takes rights away. Reading ends at the first part that fits
    nowhere; an expression without any licence gives no names and False.
    """
    output, stack, want_name = [], [], True
    for part in EXPRESSION_PART.findall(expression):
        word = part.lower()
        if word == "(" and want_name:
            stack.append(word)
        elif word == ")" and not want_name and "(" in stack:
            while (top := stack.pop()) != "(":
                output.append(top)
        elif word in OPERATORS and not want_name:
            while stack and OPERATORS.get(stack[-1], 0) >= OPERATORS[word]:
                output.append(stack.pop())
            stack.append(word)
            want_name = True
        elif word not in OPERATORS and word not in "()" and want_name:
            output.append(word)
            want_name = False
        else:
            break
    while want_name and stack:  # the last operator has no right side
        if stack.pop() != "(":
            break
    output += [x for x in reversed(stack) if x != "("]
    names, values = set(), []
    for word in output:
        if word not in OPERATORS:
            names.add(word)
            values.append(word.startswith(PERMISSIVE))
        else:
            right, left = values.pop(), values.pop()
            values.append(left or right if word == "or" else left and right if word == "and" else left)
    return names, bool(values and values[-1])


def phrase_finder() -> ahocorasick.Automaton:
    finder = ahocorasick.Automaton()
    for phrase, label in (MORE_PHRASES | NOTICE_PHRASES).items():
        finder.add_word(f" {phrase} ", (len(phrase) + 1, label, phrase in NOTICE_PHRASES))
    finder.add_word(f" {TAG_PHRASE} ", (len(TAG_PHRASE) + 1, None, False))
    finder.make_automaton()
    return finder


def scan_words(words: str, text, finder: ahocorasick.Automaton) -> tuple:
    """Places and labels in one document, given its words between single spaces and, for tags, its text."""
    n_base, first, last, at, counted, base, labels = 0, None, None, 0, 0, set(), set()
    tagged, permissive = False, None
    for end, (length, label, is_base) in finder.iter(words):
        if label is None:
            tagged = True
            continue
        labels.add(label)
        if is_base:
            start = end - length
            if start >= at:
                counted += words.count(" ", at, start)
                at, word = start, counted
            else:
                word = words.count(" ", 0, start)
            n_base, base = n_base + 1, base | {label}
            first = word if first is None else min(first, word)
            last = word if last is None else max(last, word)
    if tagged:
        for match in TAG.finditer(text.as_py()):
            names, free = read_expression(match[1])
            labels |= names
            permissive = free and permissive is not False
    return n_base, first, last, ",".join(sorted(base)), ",".join(sorted(labels)), permissive


def scan_licenses(text: Column) -> Column:
    """Licence places and labels of a text column, as a struct.

    ``n_words``, ``n_base`` (places of notice phrases), ``first_word`` and
    ``last_word`` (where the first and last place start; null without any),
    ``base_labels``, ``labels`` (also from tags and longer notices),
    ``score``: 0 without labels, else from 0.5 up to 1 the more of the text
    the notices are, and ``permissive``: whether the expressions of all tags
    can be met with permissive licences alone (null without a tag). Null and
    empty texts have no words and no labels.
    """

    @F.arrow_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, permissive boolean")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = phrase_finder()
        for texts in batches:
            data, offsets = text_bytes(texts)
            rows, counts = [], []
            for at, to in text_slices(offsets):
                folded = WORD_BYTES[data[offsets[at] : offsets[to]]]
                kept = np.ones(len(folded), bool)
                kept[1:] = (folded[1:] != 32) | (folded[:-1] != 32)
                ends = np.concatenate(([0], np.cumsum(kept)))[offsets[at : to + 1] - offsets[at]]
                body = folded[kept].tobytes()
                for k in range(to - at):
                    words = f" {body[ends[k] : ends[k + 1]].decode(errors='replace').strip(' ')} "
                    counts.append(words.count(" ") - 1 if len(words) > 2 else 0)
                    rows.append(scan_words(words, texts[at + k], finder))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            score = [0.5 + 0.5 * min(1.0, 5 * b / n) if n and found else 0.0 for n, b, found in zip(counts, columns[0], columns[4], strict=True)]
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.bool_()]
            names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "permissive"]
            values = [counts, *columns[:5], score, columns[5]]
            yield pa.StructArray.from_arrays([pa.array(list(c), t) for c, t in zip(values, kinds, strict=True)], names)

    return scan(text)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence scan of every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return documents.select("doc_id", scan_licenses(F.col("text")).alias("r")).select("doc_id", "r.*")
