"""Token ids of whole texts by way of a table of their distinct words."""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tradeloom.llm.arrow_text import gathered, pieces_of, text_bytes, text_slices

# One word as most texts have it: a blank and letters, or letters alone.
PLAIN_WORD = re.compile(r"([ \n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)")
BLANKS = b"\t\n\v\f\r "
# First bytes of the characters among which Unicode has further white space.
WIDE_BLANK_LEADS = (0xE1, 0xE2, 0xE3)


def byte_class(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer file, to be sent along with the tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def word_cuts(data: np.ndarray, offsets: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Where texts can be cut so that the parts' ids, joined, are those of the whole text.

    A token never runs from a visible character into white space, nor from an
    ASCII letter into punctuation (``marks``), so texts are cut there.
    """
    blank = byte_class(BLANKS)[data]
    cut = np.zeros(len(data), bool)
    cut[1:] = blank[1:] > blank[:-1]
    at = np.flatnonzero(cut)
    unsure = (data[at - 2] == 0xC2) | np.isin(data[np.maximum(at - 3, 0)], WIDE_BLANK_LEADS)
    cut[at[unsure]] = False
    cut[1:] |= marks[data[1:]] & byte_class(string.ascii_letters.encode())[data[:-1]]
    cut[offsets[offsets < len(data)]] = True
    return np.append(np.flatnonzero(cut), len(data))


class WordTokenizer:
    """Encodes each distinct word of a batch once and looks the ids up by position."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        kind = json.loads(definition)
        steps = [s["type"] for s in (kind["normalizer"] or {}).get("normalizers", [])]
        before = kind["pre_tokenizer"] or {}
        self.drops_blanks = steps == ["NFC", "Replace", "Lowercase"] and before.get("type") == "Sequence"
        self.plain = kind["model"]["type"] == "BPE" and (
            self.drops_blanks or not kind["normalizer"] and before.get("type") == "ByteLevel" and not before["add_prefix_space"])
        if not self.plain:
            raise ValueError("only byte-level BPE tokenizers that split at white space are supported")
        # Punctuation of added tokens is no place to cut, or these tokens would be missed.
        self.marks = byte_class(bytes(set(string.punctuation.encode()) - set("".join(t["content"] for t in kind["added_tokens"]).encode())))
        spelled = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {c: spelled.pre_tokenize_str(chr(c))[0][0] for c in (10, 32, *range(0xC0, 0x100))}

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        tokenize, plain, spelling = self.tokenizer.model.tokenize, PLAIN_WORD.fullmatch, self.spelling
        line_break = [] if self.drops_blanks else self.whole("\n")
        flat, lengths = array("I"), array("I")
        for word in chain.from_iterable(words[at : at + 10_000].cast(pa.large_string()).to_pylist() for at in range(0, len(words), 10_000)):
            before = len(flat)
            match = plain(word)
            if match is None:
                flat.extend(self.whole(word))
            else:
                if self.drops_blanks:
                    word = match[2].lower()
                elif match[1] == "\n":
                    flat.extend(line_break)
                    word = match[2]
                flat.extend([t.id for t in tokenize(word if word.isascii() and word[0] != " " else word.translate(spelling))])
            lengths.append(len(flat) - before)
        return np.frombuffer(flat, np.uint32), np.frombuffer(lengths, np.uint32).astype(np.int64)

    def encode(self, texts: pa.Array):
        """Yield (first text, ids, where each text's ids start and end) for ranges of the texts in order."""
        data, offsets = text_bytes(texts)
        cuts = word_cuts(data, offsets, self.marks)
        coded = pieces_of(data, cuts).dictionary_encode()
        codes = coded.indices.to_numpy()
        flat, lengths = self.word_ids(coded.dictionary)
        starts = np.cumsum(lengths) - lengths
        first_word = np.searchsorted(cuts[:-1], offsets)
        for at, to in text_slices(offsets):
            own = codes[first_word[at] : first_word[to]]
            ends = np.concatenate(([0], np.cumsum(lengths[own])))
            yield at, gathered(flat, starts[own], lengths[own]), ends[first_word[at : to + 1] - first_word[at]]
