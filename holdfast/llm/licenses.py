"""Fuzzy matching of short licence notices.

A notice that allows k edits is split into k + 1 seeds. An edit affects at most one seed, so every match contains at
least one seed exactly. An Aho-Corasick automaton finds all seeds in a single pass, and only the text around each hit
is passed to the much slower fuzzy matcher. The scan is a projection and requires no shuffle.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.errors import SettingsError
from holdfast.llm.buffers import slice_text_batches
from holdfast.llm.corpus import select_texts

SCAN_SCHEMA = """doc_id long, n_words long,
    matches array<struct<label string, phrase string, word long, start long, end long, edits int, score double>>"""

_WORD = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()


class Notice(NamedTuple):
    label: str
    phrase: str
    max_edits: int = 0


LICENSE_NAMES = (
    Notice("gpl", "gnu general public license", 2),
    Notice("apache", "apache license", 1),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license", 1),
)
# Additional public licence names and their standard grant phrases.
NOTICES = (
    *LICENSE_NAMES,
    Notice("agpl", "gnu affero general public license", 3),
    Notice("apache", "licensed under the apache license version 2.0", 4),
    Notice("bsd", "bsd license"),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nd", "cc by nd"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc0", "cc0 1.0 universal", 1),
    Notice("epl", "eclipse public license", 2),
    Notice("gfdl", "gnu free documentation license", 3),
    Notice("gpl", "licensed under the gnu general public license", 4),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("proprietary", "all rights reserved", 2),
    Notice(
        "unlicense", "free and unencumbered software released into the public domain", 5
    ),
)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the licence ``matches``, in text order, for each input row.

    Words are runs of ASCII letters, digits and non-ASCII characters. Before matching, A-Z is lowercased and words are
    joined with single spaces. Matches align to word boundaries. Each has the index of its first ``word``, ``start`` and
    exclusive ``end`` offsets in code points of the original text, the number of ``edits``, and a ``score`` equal to the
    unedited fraction of the phrase. When matches of one notice overlap, the one with the fewest edits is reported.

    Rows are scanned independently, so null and duplicate ids pass through. A null or empty text has no words and no
    matches.
    """
    notices = [
        notice._replace(phrase=_normalize_text(notice.phrase.encode()))
        for notice in notices
    ]
    if not notices or any(
        not 0 <= notice.max_edits < len(notice.phrase) for notice in notices
    ):
        raise SettingsError(
            "Give at least one notice, each with more characters than the edits it allows"
        )
    schema = to_arrow_schema(StructType.fromDDL(SCAN_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _NoticeFinder(notices)
        for batch in slice_text_batches(batches):
            n_words, matches = zip(
                *map(finder.scan, batch["text"].cast(pa.large_binary()).to_pylist())
            )
            yield pa.record_batch(
                [batch["doc_id"], list(n_words), list(matches)], schema=schema
            )

    return select_texts(docs).mapInArrow(scan_batches, SCAN_SCHEMA)


def _normalize_text(text: bytes) -> str:
    return b" ".join(text.translate(_NORMALIZATION_TABLE).split()).decode()


class _NoticeFinder:
    def __init__(self, notices: Sequence[Notice]) -> None:
        self.seeds = ahocorasick.Automaton()
        self.patterns = {}
        for notice in notices:
            phrase, n_seeds = notice.phrase, notice.max_edits + 1
            for start, end in pairwise(
                len(phrase) * i // n_seeds for i in range(n_seeds + 1)
            ):
                self.seeds.add_word(
                    phrase[start:end],
                    [*self.seeds.get(phrase[start:end], []), (notice, end)],
                )
            self.patterns[notice] = [
                regex.compile(f"(?:{regex.escape(phrase)}){{e<={k}}}")
                for k in range(n_seeds)
            ]
        self.seeds.make_automaton()

    def scan(self, raw_text: bytes) -> tuple[int, list[tuple]]:
        text = _normalize_text(raw_text)
        n_words = text.count(" ") + bool(text)
        candidate_starts: dict[Notice, set[int]] = {}
        for last_index, seed_entries in self.seeds.iter(text):
            for notice, seed_end in seed_entries:
                candidate_starts.setdefault(notice, set()).add(
                    last_index + 1 - seed_end
                )
        match_spans = sorted(
            (*span, notice)
            for notice in candidate_starts
            for span in self._verified(text, notice, candidate_starts[notice])
        )
        if not match_spans:
            return n_words, []

        word_spans = [word.span() for word in _WORD.finditer(raw_text.decode())]
        next_starts = list(accumulate(end - start + 1 for start, end in word_spans))
        matches = []
        for start, end, edits, (label, phrase, _) in match_spans:
            first_word = bisect_right(next_starts, start)
            last_word = bisect_right(next_starts, end)
            matches.append(
                (
                    label,
                    phrase,
                    first_word,
                    word_spans[first_word][0],
                    word_spans[last_word][1],
                    edits,
                    1 - edits / len(phrase),
                )
            )
        return n_words, matches

    def _verified(
        self, text: str, notice: Notice, candidate_starts: set[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, edits)`` for each match near the start offsets implied by the seed hits."""
        patterns = self.patterns[notice]
        max_edits = notice.max_edits
        length = len(notice.phrase)
        spans = set()
        for offset in candidate_starts:
            starts = range(
                max(offset - max_edits, 0), min(offset + max_edits, len(text)) + 1
            )
            ends = range(
                max(offset + length - max_edits, 0),
                min(offset + length + max_edits, len(text)) + 1,
            )
            word_starts = [
                start for start in starts if start == 0 or text[start - 1] == " "
            ]
            word_ends = [end for end in ends if end == len(text) or text[end] == " "]
            spans.update(
                (start, end)
                for start in word_starts
                for end in word_ends
                if start < end
            )

        matched_offsets: set[int] = set()
        for edits, pattern in enumerate(patterns):
            for start, end in sorted(spans):
                if matched_offsets.isdisjoint(range(start, end)) and pattern.fullmatch(
                    text[start:end]
                ):
                    matched_offsets.update(range(start, end))
                    yield start, end, edits
