import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paperlake.llm import queries
from paperlake.llm.license_templates import TEMPLATES, Template
from paperlake.llm.licenses import TemplateIndex, align_in_band, scan_licenses, winnow
from tests.comparison import collect_rows, values
from tests.llm.helpers import make_df, generate_text, read_table_rows

INDEX = TemplateIndex(TEMPLATES, 0.5)
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License": "MIT",
}


def render_template(template):
    return re.sub("[{}]", "", template.text).rstrip("./")


def test_query_detects_exactly_the_expected_notices(spark, export_dir):
    findings = {
        row["doc_id"]: row
        for row in collect_rows(queries.license_findings(spark, export_dir))
    }
    for row in read_table_rows(export_dir, "documents"):
        notices = re.finditer("|".join(NOTICES), row["text"] or "")
        expected = [(NOTICES[match[0]], 1.0, *match.span()) for match in notices]
        assert [
            tuple(match.values()) for match in findings[row["doc_id"]]["matches"]
        ] == expected
        assert findings[row["doc_id"]]["licenses"] == sorted(
            {name for name, *_ in expected}
        )


def test_each_template_fully_matches_only_its_own_license():
    rng = random.Random(0)
    for template in TEMPLATES:
        prefix = generate_text(rng, 50) + "\n"
        notice = render_template(template).upper().replace("\n", "\n * ")
        standalone, embedded = INDEX.scan(
            [notice, f"{prefix}{notice}. {generate_text(rng, 50)}"]
        )
        assert standalone == [(template.license, 1.0, 0, len(notice))]
        assert embedded == [
            (template.license, 1.0, len(prefix), len(prefix) + len(notice))
        ]


def test_detects_edited_license_with_partial_coverage():
    words = re.findall(r"\w+", render_template(TEMPLATES[0]))
    edited = [word if i % 10 != 5 else "changed" for i, word in enumerate(words)]
    text = " ".join(
        [*edited[:40], "with six more words put in", *edited[40:80], *edited[84:]]
    )
    [[(name, coverage, start, end)]] = INDEX.scan([text])
    assert (name, start, end) == ("MIT", 0, len(text))
    assert coverage == pytest.approx(
        (len(words) - edited.count("changed") - 4) / len(words)
    )


def test_ignores_similar_phrases_and_fragments():
    fragment = render_template(TEMPLATES[0])[:200]
    texts = [
        "Released under the Example License.",
        "All rights",
        "reserved",
        fragment,
        "Licensed under CC",
    ]
    assert INDEX.scan(texts) == [[]] * len(texts)


@settings(deadline=None)
@given(
    st.text("abcé1", min_size=17, max_size=17),
    st.lists(st.text(max_size=30), min_size=5, max_size=5),
)
def test_texts_that_share_a_window_share_a_fingerprint(shared, filler):
    hashes, text_ids, _ = winnow(
        [
            filler[0] + shared + filler[1],
            filler[2],
            filler[3] + shared.upper() + filler[4],
        ],
        8,
    )
    assert set(hashes[text_ids == 0]) & set(hashes[text_ids == 2])


@given(
    st.lists(st.sampled_from("abc"), max_size=9),
    st.lists(st.sampled_from("abc"), max_size=9),
)
def test_full_width_banded_alignment_matches_smith_waterman(template, words):
    scores = [[0] * (len(words) + 1) for _ in range(len(template) + 1)]
    for row, template_word in enumerate(template):
        for column, word in enumerate(words):
            diagonal = scores[row][column] + (2 if word == template_word else -1)
            scores[row + 1][column + 1] = max(
                0, diagonal, scores[row][column + 1] - 1, scores[row + 1][column] - 1
            )
    assert max(
        (match.score for match in align_in_band(template, words, -9, 9)), default=0
    ) == max(map(max, scores))


def test_handles_edge_case_rows(spark):
    notice = "Use it as you please"
    long_text = f"{generate_text(random.Random(0), 300_000)} 😀 {notice}"
    rows = [
        (1, None),
        (None, ""),
        (2, f"{notice}. " * 500),
        (3, long_text),
        (3, long_text),
    ]
    docs_df = make_df(spark, rows).selectExpr("*", "'x' licenses")
    scanned_df = scan_licenses(
        docs_df, [Template("First", notice), Template("Tied", notice)]
    )
    summary_df = scanned_df.selectExpr(
        "doc_id",
        "size(licenses) n",
        "array_distinct(licenses.license) names",
        "array_max(licenses.end) last",
    )
    long_text_row = (3, 1, ["First"], len(long_text))
    expected = [
        (None, 0, [], None),
        (1, 0, [], None),
        (2, 500, ["First"], 500 * 22 - 2),
        long_text_row,
        long_text_row,
    ]
    assert values(summary_df, "doc_id", "n", "names", "last") == expected
    assert scan_licenses(docs_df.limit(0)).collect() == []
