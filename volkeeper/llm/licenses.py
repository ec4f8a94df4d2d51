"""Scan texts for licenses with ordered signature rules.

A keyword prefilter selects the few :mod:`rules <volkeeper.llm.license_rules>` whose keyword occurs
in a text, and only those are matched. Overlapping detections are then resolved by priority, length
and rule order: a detection is suppressed if it is contained in an accepted detection, or overlaps
an accepted detection with a higher priority. The scan is map-only and needs no shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from volkeeper.llm.corpus import valid_text
from volkeeper.llm.license_rules import RULE_KINDS, SUFFIXES
from volkeeper.llm.runtime import configure_session

# Lowercases A-Z and replaces every non-alphanumeric ASCII byte with a space.
_WORD_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_SCAN_RESULT_SCHEMA = """n_words bigint, detections array<struct<
    label: string, kind: string, rule: int, confidence: double, first_word: bigint,
    last_word: bigint, start: bigint, end: bigint, suppressed: boolean>>"""


@dataclass(frozen=True)
class Rule:
    """A license signature rule.

    The higher ``priority`` wins on overlap, and a rule without a label only suppresses other
    matches. A match is valid only if ``suffix`` immediately follows its last word.
    """

    label: str | None
    keyword: str
    pattern: str
    kind: str
    priority: int
    confidence: float
    suffix: str = ""

    @cached_property
    def regex(self) -> re.Pattern[bytes]:
        return re.compile(f" (?:{self.pattern})(?= )".encode())


RULES = tuple(
    Rule(*signature, kind, len(RULE_KINDS) - rank, confidence, SUFFIXES.get(kind, ""))
    for rank, (kind, confidence, signatures) in enumerate(RULE_KINDS)
    for signature in signatures
)


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Detect the licenses that each text names or quotes.

    Returns each row's ``doc_id``, ``n_words``, all ``detections`` in text order, the sorted
    ``labels`` of the unsuppressed detections, and their highest confidence as ``score``. A detection
    has its ``rule`` index, first and last word indices, and code point span, all zero-based.

    Words are runs of digits, letters and non-ASCII characters. A null text has no words. If nothing
    is detected, the arrays are empty and the score is 0.
    """
    configure_session(documents.sparkSession)
    keyword_index = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        keyword_index[rule.keyword.encode()].append(rule_id)
    result_type = to_arrow_type(DataType.fromDDL(_SCAN_RESULT_SCHEMA))

    @arrow_udf(_SCAN_RESULT_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        results = []
        for text in texts.to_pylist():
            words = text.translate(_WORD_TRANSLATION_TABLE).split()
            candidates = {
                i: rules[i]
                for keyword in keyword_index.keys() & words
                for i in keyword_index[keyword]
            }
            results.append(
                {
                    "n_words": len(words),
                    "detections": _detect_licenses(text, words, candidates),
                }
            )
        return pa.array(results, result_type)

    accepted_sql = (
        "filter(found.detections, d -> NOT d.suppressed AND d.label IS NOT NULL)"
    )
    return documents.select(
        "doc_id", scan(valid_text().cast("binary")).alias("found")
    ).selectExpr(
        "doc_id",
        "found.*",
        f"sort_array(array_distinct({accepted_sql}.label)) AS labels",
        f"coalesce(array_max({accepted_sql}.confidence), 0) AS score",
    )


def _detect_licenses(
    text: bytes, words: list[bytes], rules: dict[int, Rule]
) -> list[dict]:
    normalized = b" %b " % b" ".join(words) if rules else b""
    matches = [
        (i, match)
        for i, rule in rules.items()
        for match in rule.regex.finditer(normalized)
    ]
    if not matches:
        return []
    space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == 32)
    spans, decoded_text, (starts, ends) = [], text.decode(), _find_word_spans(text)
    for rule_id, match in matches:
        match_start = (
            match.start("own") - 1 if "own" in match.re.groupindex else match.start()
        )
        first, stop = space_offsets.searchsorted((match_start, match.end())).tolist()
        if decoded_text.startswith(rules[rule_id].suffix, ends[stop - 1]):
            spans.append((first, stop, rule_id))
    accepted = _filter_suppressed_matches(spans, rules)
    return [
        {
            "label": rules[rule_id].label,
            "kind": rules[rule_id].kind,
            "rule": rule_id,
            "confidence": rules[rule_id].confidence,
            "first_word": first,
            "last_word": stop - 1,
            "start": starts[first],
            "end": ends[stop - 1],
            "suppressed": (first, stop, rule_id) not in accepted,
        }
        for first, stop, rule_id in sorted(spans)
    ]


def _filter_suppressed_matches(
    spans: list[tuple[int, int, int]], rules: dict[int, Rule]
) -> set[tuple[int, int, int]]:
    """Return the unsuppressed spans, each as (first word, exclusive end word, rule index)."""
    spans_by_word = defaultdict(list)
    for span in sorted(
        spans, key=lambda s: (-rules[s[2]].priority, s[0] - s[1], s[2], s[0])
    ):
        first, stop, rule_id = span
        if not any(
            other_first <= first
            and stop <= other_stop
            or rules[other_id].priority > rules[rule_id].priority
            for word_index in range(first, stop)
            for other_first, other_stop, other_id in spans_by_word[word_index]
        ):
            for word_index in range(first, stop):
                spans_by_word[word_index].append(span)
    return {span for word_spans in spans_by_word.values() for span in word_spans}


def _find_word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each word, in code points."""
    in_word = np.frombuffer(text.translate(_WORD_TRANSLATION_TABLE), np.uint8) != 32
    in_word = in_word[np.frombuffer(text, np.uint8) & 0xC0 != 0x80]
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
