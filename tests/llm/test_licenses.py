"""Tests for license detection: keyword lookup of rules and resolution of overlapping matches."""

import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
    split_alphanumeric_words,
    read_table_rows,
)
from tests.support import to_multiset
from volkeeper.llm import jobs
from volkeeper.llm.licenses import RULES, Rule, scan_licenses

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC BY-NC-SA, see https://creativecommons.org/licenses/by-nc-sa/4.0/": [
        "cc-by-nc-sa"
    ],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "# SPDX-License-Identifier: MIT-0": ["mit-0"],
    "GNU Lesser General Public\n * License as published by the Free Software Foundation; either\n"
    " * version 2.1 of the License": ["lgpl-2.1"],
    "Neither the name of Example Ltd. nor its staff may be used to endorse it": [
        "bsd-3-clause"
    ],
    "Apache License 2.0; not licensed under the GPL v3. All rights reserved": [
        "apache-2.0",
        "proprietary",
    ],
    "It is compatible with the MIT license.": [],
    "© 2020 — TOUS DROITS RÉSERVÉS": ["proprietary"],
    "Kaffee mit Milch; submit license forms, or cc bystanders": [],
}


def test_rule_set_has_over_200_unique_patterns():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 200


@settings(
    max_examples=1500,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.sampled_from(RULES), st.data())
def test_every_rule_match_contains_its_keyword(rule, data):
    text = data.draw(st.from_regex(rule.pattern, fullmatch=True))
    assert rule.keyword in text.split(" ")


def test_reports_most_specific_labels_and_valid_spans(spark):
    texts = list(NOTICES)
    results = scan_licenses(
        create_documents_df(
            spark, [make_document(n, text) for n, text in enumerate(texts)]
        )
    ).collect()
    assert {texts[row.doc_id]: row.labels for row in results} == NOTICES
    for row in results:
        text = texts[row.doc_id]
        assert (row.score > 0) == bool(row.labels)
        for detection in row.detections:
            words = split_alphanumeric_words(text)[
                detection.first_word : detection.last_word + 1
            ]
            assert (
                split_alphanumeric_words(text[detection.start : detection.end]) == words
            )
            assert re.fullmatch(RULES[detection.rule].pattern, " ".join(words))


@pytest.mark.parametrize(
    ("priorities", "standing"),
    [
        ((1, 1, 1), ["abc", "cd"]),
        ((1, 2, 1), ["b", "cd"]),
        ((2, 2, 1), ["abc"]),
        ((1, 0, 2), ["b", "cd"]),
    ],
)
def test_priority_and_containment_resolve_overlaps(spark, priorities, standing):
    rules = [
        Rule(name, name[0], " ".join(name), "test", priority, 0.5)
        for name, priority in zip(["abc", "b", "cd"], priorities)
    ]
    (row,) = scan_licenses(
        create_documents_df(spark, [make_document(1, "a b c d")], partitions=1), rules
    ).collect()
    assert (row.labels, len(row.detections)) == (standing, 3)


def test_handles_edge_cases_and_notice_at_end_of_long_text(spark):
    rows = [
        *make_edge_case_documents(),
        make_document(1, "word " * 300_000 + "MIT license"),
        make_document(2, "cc by " * 20_000),
    ]
    counts_df = scan_licenses(create_documents_df(spark, rows)).selectExpr(
        "doc_id", "n_words", "size(detections)"
    )
    assert to_multiset(counts_df) == Counter(
        (
            row["doc_id"],
            len(split_alphanumeric_words(row["text"])),
            {1: 1, 2: 20_000}.get(row["doc_id"], 0),
        )
        for row in rows
    )


def test_job_reports_every_occurrence_of_common_license_names(spark, sample):
    label_by_phrase = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    report = {
        row.doc_id: row for row in jobs.license_report(spark, sample(0.01)).collect()
    }
    for input_row in read_table_rows(sample(0.01)):
        words, row = (
            split_alphanumeric_words(input_row["text"]),
            report[input_row["doc_id"]],
        )
        ngrams = (
            (start, " ".join(words[start : start + n]))
            for start in range(len(words))
            for n in (2, 4)
        )
        label_by_position = {
            start: label_by_phrase[ngram]
            for start, ngram in ngrams
            if ngram in label_by_phrase
        }
        first = min(label_by_position, default=None)
        last = max(label_by_position, default=None)
        labels = sorted(set(label_by_position.values()))
        assert row[1:6] == (
            len(words),
            len(label_by_position),
            first,
            last,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert {"cc-by,cc-by-nc", "gpl,gpl-3.0", "proprietary"} <= {
        r.labels for r in report.values()
    }


def test_reports_every_operand_of_spdx_expression(spark):
    expected = {
        "MIT OR Apache-2.0": ["apache-2.0", "mit"],
        "GPL-2.0+": ["gpl-2.0-or-later"],
        "GPL-2.0 + more": ["gpl-2.0"],
        "ISC AND (GPL-3.0+ OR BSD-3-Clause)": [
            "bsd-3-clause",
            "gpl-3.0-or-later",
            "isc",
        ],
        "GPL-2.0-or-later WITH Linux-syscall-note": [
            "gpl-2.0-or-later",
            "linux-syscall-note",
        ],
        "MIT\nneeds curl and zlib": ["mit"],
    }
    rows = [
        make_document(n, f"é SPDX-License-Identifier: {expression}")
        for n, expression in enumerate(expected)
    ]
    results = (
        scan_licenses(create_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.labels for row in results] == list(expected.values())
