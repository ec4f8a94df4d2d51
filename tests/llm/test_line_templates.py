"""Tests that line templates mask variable fields and only recurring templates are dropped."""

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.llm.corpora import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
    generate_words,
    read_table_rows,
)
from tests.support import to_multiset, index_by_key
from volkeeper.llm import jobs
from volkeeper.llm.line_templates import drop_recurring_lines, find_recurring_lines


def masked(line):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", line)
    digit_flags = [bool(re.search("[0-9]", token)) for token in tokens]
    return tuple(
        "<*>" if has_digit and not all(digit_flags) else token
        for token, has_digit in zip(tokens, digit_flags)
    )


def compute_expected_templates(rows, depth=2, similarity="0.6", min_documents=3):
    leaves = defaultdict(set)
    templates = {}
    texts_by_template = defaultdict(set)
    lines_by_doc = {
        (r["doc_id"], r["text"]): (r["text"] or "").split("\n") for r in rows
    }
    for line in filter(
        None,
        (masked(line) for doc_lines in lines_by_doc.values() for line in doc_lines),
    ):
        leaves[len(line), line[:depth]].add(line)
    for leaf_lines in leaves.values():
        support = Counter(field for line in leaf_lines for field in enumerate(line))
        for line in leaf_lines:
            suffix = list(enumerate(line))[depth:]
            ranked_support = sorted((support[field] for field in suffix), reverse=True)
            min_support = (
                ranked_support[math.ceil(Fraction(similarity) * len(suffix)) - 1]
                if suffix
                else 0
            )
            fields = (
                token if support[position, token] >= min_support else "<*>"
                for position, token in suffix
            )
            templates[line] = (*line[:depth], *fields)
    for (_, text), doc_lines in lines_by_doc.items():
        for line in filter(None, map(masked, doc_lines)):
            texts_by_template[templates[line]].add(text)
    expected = Counter()
    for row in rows:
        doc_lines = lines_by_doc[row["doc_id"], row["text"]]
        keep_mask = [
            len(texts_by_template[templates.get(masked(line))]) < min_documents
            for line in doc_lines
        ]
        text = row["text"] and "\n".join(
            line for line, keep in zip(doc_lines, keep_mask) if keep
        )
        expected[
            row["doc_id"],
            text,
            len(doc_lines) if row["text"] else 0,
            keep_mask.count(False),
        ] += 1
    return expected


def test_variable_fields_become_wildcards(spark):
    # The log lines are synthetic.
    visits = [("ada", "paris"), ("bo", "oslo"), ("cy", "oslo")]
    rows = [
        make_document(
            n,
            f"Session opened for {name} from {town} today\n"
            f"Session opened late because {name} overslept again\n"
            f"Page {n} of 12\n\n{n} {n}\nThe story of {name} {town}",
        )
        for n, (name, town) in enumerate(visits)
    ]
    rows.append(
        make_document(3, "Only here\nOnly here\nOnly here\n  Page\t7a of x9 \r")
    )
    assert to_multiset(
        find_recurring_lines(create_documents_df(spark, rows)),
        "template",
        "n_documents",
    ) == {
        ("Session opened for <*> from <*> today", 3): 3,
        ("Session opened late because <*> overslept again", 3): 3,
        ("Page <*> of <*>", 4): 4,
    }


def test_all_lines_can_be_dropped_and_duplicate_rows_count_once(spark):
    rows = [
        make_document(1, "footer"),
        make_document(2, "a\n\nfooter\n"),
        make_document(None, "footer\nb"),
        *[make_document(4, "c")] * 3,
    ]
    cleaned_df = drop_recurring_lines(create_documents_df(spark, rows)).distinct()
    assert index_by_key(cleaned_df, "doc_id", "text", "n_lines", "n_dropped") == {
        1: ("", 1, 1),
        2: ("a\n\n", 4, 1),
        None: ("b", 2, 1),
        4: ("c", 1, 0),
    }


@pytest.mark.parametrize(
    ("depth", "similarity", "min_documents"), [(1, "0.5", 4), (0, "0.7", 2)]
)
def test_matches_reference_implementation(spark, depth, similarity, min_documents):
    rng = random.Random(depth)
    tokens = ["get", "put", "put", "ok", "x1", "22", "é", "<*>"]

    def generate_line():
        return " ".join(
            rng.choices(tokens + generate_words(rng.random(), 2), k=rng.randrange(8))
        )

    rows = [
        make_document(n, "\n".join(generate_line() for _ in range(rng.randrange(9))))
        for n in range(150)
    ]
    rows += [
        make_document(200, "\n".join(["ok", *generate_words(0, 2)] * 20_000)),
        *make_edge_case_documents(),
    ]
    cleaned_df = drop_recurring_lines(
        create_documents_df(spark, rows),
        depth=depth,
        similarity=float(similarity),
        min_documents=min_documents,
    )
    assert to_multiset(cleaned_df.drop("dropped_lines")) == compute_expected_templates(
        rows, depth, similarity, min_documents
    )


def test_job_matches_reference_implementation(spark, sample):
    cleaned_df = jobs.boilerplate_removal(spark, sample(0.01))
    assert to_multiset(cleaned_df.drop("dropped_lines")) == compute_expected_templates(
        read_table_rows(sample(0.01))
    )


def test_drops_shared_footer_and_preserves_duplicate_article_bodies(spark):
    bodies = ["the article\nin two lines"] * 3 + ["a note", "another note"]
    rows = [make_document(n, f"{body}\nfooter") for n, body in enumerate(bodies)]
    cleaned_df = drop_recurring_lines(create_documents_df(spark, rows))
    assert index_by_key(cleaned_df, "doc_id", "text") == dict(enumerate(bodies))
