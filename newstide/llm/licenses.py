"""Licence notice detection using conditional compression.

A block of text containing a licence compresses better when the compressor is primed with that licence.
Each candidate block is compressed with every template as a raw Zstandard dictionary, and the templates are
ranked by bytes saved. The top-ranked templates are then aligned with the block word by word to confirm
the match and report differences in wording. Detection runs in a single pass with no shuffle.
"""

import math
import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from newstide.functions.arrays import ColumnOrName
from newstide.llm.license_templates import TEMPLATES, LicenseTemplate
from newstide.llm.tasks import arrow_schema

FINDING_SCHEMA = "license string, start int, end int, bytes_saved int, similarity double, differences array<string>"

_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
_COMPRESSION_LEVEL = 12


def find_licenses(
    text: ColumnOrName,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = 0.75,
) -> Column:
    """Return an array of all licence notices in the text, ordered by position; empty for null or blank text.

    Each finding has the ``license``, its character offsets ``start`` and ``end`` (exclusive), the ``bytes_saved``
    by its template, the ``similarity`` (1 minus the word edits per template word), and the ``differences`` as
    ``template words -> found words``. Case, punctuation and line breaks are ignored. If several templates
    match the same words, the one that saves the most bytes is used, with ties broken by template order.
    """
    result_type = pa.list_(pa.struct(arrow_schema(FINDING_SCHEMA)))

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(templates, min_similarity)
        for texts in batches:
            findings = [[] for _ in range(len(texts))]
            for i in scanner.worth_scanning(texts):
                findings[i] = scanner.scan(texts[i].as_py())
            yield pa.array(findings, result_type)

    return arrow_udf(scan_batches, f"array<struct<{FINDING_SCHEMA}>>")(text)


def _tokenize(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def _build_compressor(dictionary_text: str = "") -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        dictionary_text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=dictionary if dictionary_text else None
    )


class _CompiledTemplate:
    """A tokenized template and a compressor that uses it as a dictionary."""

    def __init__(self, template: LicenseTemplate):
        self.license = template.license
        self.words = _tokenize(template.wording)
        self.essentials = [tuple(_tokenize(phrase)) for phrase in template.essentials]
        self.compressor = _build_compressor(f" {' '.join(self.words)} ")
        if not self.essentials or not self.has_essentials(self.words):
            raise ValueError(
                f"the template of {template.license} needs essential phrases from its wording"
            )

    def has_essentials(self, words: Sequence[str]) -> bool:
        text = f" {' '.join(words)} "
        return all(f" {' '.join(phrase)} " in text for phrase in self.essentials)

    def closest_passage(self, block: Sequence[str]) -> tuple[int, int, int]:
        """Return the start, end and word edit distance of the best-matching passage in the block."""
        distances_by_end = _edit_distances(self.words, block)
        end = int(distances_by_end.argmin())
        length = int(_edit_distances(self.words[::-1], block[:end][::-1]).argmin())
        return end - length, end, int(distances_by_end[end])

    def differences(self, passage: Sequence[str]) -> list[str]:
        opcodes = SequenceMatcher(
            None, self.words, passage, autojunk=False
        ).get_opcodes()
        return [
            f"{' '.join(self.words[start:end])} -> {' '.join(passage[found_start:found_end])}"
            for tag, start, end, found_start, found_end in opcodes
            if tag != "equal"
        ]


def _edit_distances(pattern: Sequence[str], words: Sequence[str]) -> np.ndarray:
    """Return, for each position in ``words``, the minimum edit distance from ``pattern`` to a passage ending there."""
    text = np.array(words, object)
    positions = np.arange(len(words) + 1)
    row = np.zeros(len(words) + 1, int)
    for word in pattern:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (text != word)))
        row = np.minimum.accumulate(row - positions) + positions
    return row


class LicenseScanner:
    """Scans one text at a time. Candidate blocks surround an *anchor*, the first essential phrase of a template."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        min_similarity: float = 0.75,
    ):
        self._wordings = [_CompiledTemplate(template) for template in templates]
        self._min_similarity = min_similarity
        self._plain = _build_compressor()
        # Process longer templates first, so that they match before any shorter notice they contain.
        self._reach: dict[tuple[str, ...], int] = {}
        for compiled in sorted(
            self._wordings, key=lambda compiled: -len(compiled.words)
        ):
            self._reach.setdefault(
                compiled.essentials[0],
                math.ceil(len(compiled.words) * (2 - min_similarity)),
            )

    def worth_scanning(self, texts: pa.Array) -> np.ndarray:
        """Return the indices of the texts that may contain an anchor phrase."""
        anchor_regex = "|".join(
            r"[\W_]*".join(map(re.escape, anchor)) for anchor in self._reach
        )
        return np.flatnonzero(
            pc.match_substring_regex(texts, anchor_regex, ignore_case=True).fill_null(
                False
            )
        )

    def scan(self, text: str) -> list[dict]:
        spans = [match.span() for match in _WORD_PATTERN.finditer(text)]
        words = [text[start:end].lower() for start, end in spans]
        positions_by_word = {anchor[0]: [] for anchor in self._reach}
        for i, word in enumerate(words):
            if word in positions_by_word:
                positions_by_word[word].append(i)

        findings = []
        for anchor, radius in self._reach.items():
            for i in positions_by_word[anchor[0]]:
                offset = max(0, i + len(anchor) - radius)
                while tuple(words[i : i + len(anchor)]) == anchor and (
                    match := self._identify(words[offset : i + radius])
                ):
                    start, end = offset + match["start"], offset + match["end"]
                    words[start:end] = [""] * (end - start)
                    findings.append(
                        {**match, "start": spans[start][0], "end": spans[end - 1][1]}
                    )
        return sorted(findings, key=lambda finding: finding["start"])

    def _identify(self, block: list[str]) -> dict | None:
        """Return a finding for the best-compressing template that matches, with word offsets into the block."""
        content = f" {' '.join(block)} ".encode()
        baseline_size = len(self._plain.compress(content))
        savings = [
            baseline_size - len(template.compressor.compress(content))
            for template in self._wordings
        ]
        for bytes_saved, template in sorted(
            zip(savings, self._wordings), key=lambda pair: -pair[0]
        ):
            if bytes_saved > 0 and template.has_essentials(block):
                start, end, edit_distance = template.closest_passage(block)
                similarity = 1 - edit_distance / len(template.words)
                if similarity >= self._min_similarity and template.has_essentials(
                    block[start:end]
                ):
                    return {
                        "license": template.license,
                        "start": start,
                        "end": end,
                        "bytes_saved": bytes_saved,
                        "similarity": similarity,
                        "differences": template.differences(block[start:end]),
                    }
        return None
