"""Finding license notices in documents, with a few edits allowed.

A notice with at most k edits leaves one of k + 1 pieces of the notice
untouched, so exact searches for the pieces find every candidate place.  Only
there does bounded-error matching check the whole notice and report its span.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from trajframe.llm.storage import with_columns

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

#: Phrases that name a license by themselves, as lower-case words.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Short notices, as lower-case words, and the label that each stands for.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit-notice",
    "licensed under the gnu general public license": "gpl-notice",
    "this program is free software you can redistribute it and or modify it": "gpl-notice",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under a creative commons attribution": "cc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "all-rights-reserved",
}
#: One edit (a character put in, left out or replaced) is allowed for each so many characters of a notice.
CHARACTERS_PER_EDIT = 12


class Notice:
    """A notice cut into pieces, of which one is untouched in any match."""

    def __init__(self, text: str, label: str) -> None:
        self.text, self.label = text.encode(), label
        self.edits = len(self.text) // CHARACTERS_PER_EDIT
        cuts = [len(self.text) * k // (self.edits + 1) for k in range(self.edits + 2)]
        self.pieces = [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(rb"(?b)(?<![^ ])(?:%s){e<=%d}(?![^ ])" % (regex.escape(self.text), self.edits))

    def places(self, text: bytes) -> list[int]:
        """Where in the text the notice may begin, give or take its edits."""
        found = set()
        for offset, piece in self.pieces:
            at = text.find(piece)
            while at >= 0:
                found.add(at - offset)
                at = text.find(piece, at + 1)
        return sorted(found)

    def find(self, text: bytes) -> list[tuple[int, int, int]]:
        """(start, end, edits) of each match in a text of words with one space between each two.

        Each place is checked by itself, so that a notice with edits is also found right
        next to a better one.  Of matches that overlap, the one with the fewest edits stays.
        """
        room, found = self.edits + 1, set()
        for place in self.places(text):
            match = self.pattern.search(text, max(0, place - room), place + len(self.text) + room)
            if match and match.end() > match.start():
                found.add((sum(match.fuzzy_counts), match.start(), match.end()))
        kept: list[tuple[int, int, int]] = []
        for edits, start, end in sorted(found):
            k = bisect_left(kept, (start,))
            if (k == 0 or kept[k - 1][1] <= start) and (k == len(kept) or kept[k][0] >= end):
                kept.insert(k, (start, end, edits))
        return kept


@cache
def _notices(notices: tuple[tuple[str, str], ...]) -> list[Notice]:
    return [Notice(*n) for n in notices]


def _exact(text: bytes, phrases: dict[str, str]) -> Iterator[tuple[str, int]]:
    """(label, start) of each phrase's words in a text with a space at either end."""
    for phrase, label in phrases.items():
        words = b" %s " % phrase.encode()
        at = text.find(words)
        while at >= 0:
            yield label, at
            at = text.find(words, at + 1)


def find_licenses(docs: DataFrame, text_column: str = "text", phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Add the license phrases and notices of each document.

    The whole text counts as a sequence of words: runs of ASCII letters, digits
    and non-ASCII characters, with A-Z lower-cased.  New columns: ``n_words``;
    ``phrases``, the places (from word 0) where a phrase's words stand one
    after another; ``notices``, the spans (``first`` up to but without
    ``last``, in words) that match a notice with ``edits`` edits, at most one
    for each 12 characters; and ``license_score``, from 0 (nothing found) to 1
    (a phrase, or a notice without edits).

    A null or empty text has no words and nothing found.
    """
    schema = "n_words long, phrases array<struct<label:string,word:long>>, notices array<struct<label:string,first:long,last:long,edits:int>>, license_score double"
    types = [pa.int64(), pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())])), pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("edits", pa.int32())])), pa.float64()]

    def search(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = []
        for value in batch.column(0):
            words = WORD.findall((value.as_py() or "").encode().lower())
            text = b" ".join(words)
            # The n-th word starts where the words before it end, with one space each.
            starts = [0, *accumulate(len(word) + 1 for word in words)]
            exact = [{"label": label, "word": bisect_left(starts, start)} for label, start in _exact(b" %s " % text, phrases)]
            score, found = float(bool(exact)), []
            for notice in _notices(tuple(notices.items())):
                for start, end, edits in notice.find(text):
                    found.append({"label": notice.label, "first": bisect_right(starts, start) - 1, "last": bisect_left(starts, end), "edits": edits})
                    score = max(score, 1 - edits / len(notice.text))
            rows.append((len(words), exact, found, score))
        return [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 4, types, strict=True)]

    return with_columns(docs, [text_column], schema, search)
