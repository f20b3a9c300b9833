"""Tests for license scanning. The text around the notices and the license named 'Test' are synthetic."""

import random
import re

import pandas as pd
import pytest

from placecast.llm import queries
from placecast.llm.license_scan import scan_licenses
from placecast.llm.license_templates import LICENSES, License
from placecast.sources.tables import create_local_df
from tests.helpers import collect_sorted_rows
from tests.llm.made_up_corpus import generate_text, create_texts_df


def shingles(text):
    words = re.findall(r"\w+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_templates_match_only_their_own_license_at_any_offset(spark):
    notices = [(entry.name, text) for entry in LICENSES for text in entry.templates] * 3
    texts = [
        f"{generate_text(i, i)}\n# {text.upper().replace(' ', '\n * ', 2)} {generate_text(-i, 30)}"
        for i, (_, text) in enumerate(notices)
    ]
    rows = sorted(scan_licenses(create_texts_df(spark, texts)).collect())
    assert [row.licenses for row in rows] == [[name] for name, _ in notices]
    for row, (_, text) in zip(rows, notices, strict=True):
        full_match = (row.doc_id, row.doc_id + len(re.findall(r"\w+", text)), 1)
        assert full_match in [
            (match.start_word, match.end_word, match.containment)
            for match in row.matches
        ]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edited_copies_match_iff_containment_meets_threshold(spark):
    rng = random.Random(0)
    template = generate_text(0, 70, "bb")
    edited = [
        " ".join(
            "odd one" if rng.random() < 0.07 else word for word in template.split()
        )
        for _ in range(150)
    ]
    texts = [
        f"{generate_text(i, i)} {copy} {generate_text(i, 9)}"
        for i, copy in enumerate(edited)
    ]
    containments = [
        len(shingles(text) & shingles(template)) / len(shingles(template))
        for text in texts
    ]
    result_df = scan_licenses(
        create_texts_df(spark, texts), [License("Test", "permissive", (template,))]
    )
    assert collect_sorted_rows(result_df.select("doc_id", "matches.containment")) == [
        (i, [containment] * (containment >= 0.8))
        for i, containment in enumerate(containments)
    ]
    assert 30 < sum(containment >= 0.8 for containment in containments) < 120


def test_detects_multiple_notices_and_ignores_scattered_words(spark):
    texts = [
        "All rights reserved. Released under the MIT License.",
        f"under the MIT {generate_text(1, 50)} the MIT License",
    ]
    result_df = scan_licenses(create_texts_df(spark, texts)).select(
        "doc_id", "licenses"
    )
    assert collect_sorted_rows(result_df) == [
        (0, ["LicenseRef-All-Rights-Reserved", "MIT"]),
        (1, []),
    ]


def test_detects_reworded_notice_at_any_distance_from_related_license(spark):
    header = next(entry for entry in LICENSES if entry.name == "GPL-3.0").templates[-1]
    reworded = header.replace("version 3 of the License", "version 2")
    texts = [
        f"{generate_text(1, offset)} {header} {generate_text(2, gap)} {reworded}"
        for offset in (0, 45)
        for gap in range(0, 300, 10)
    ]
    result_df = scan_licenses(create_texts_df(spark, texts))
    assert collect_sorted_rows(result_df.select("licenses")) == [
        (["GPL-2.0", "GPL-3.0"],)
    ] * len(texts)


def test_each_occurrence_of_a_template_matches_once(spark):
    gaps = (0, 1, 5, 40)
    texts = [f"under the MIT License {generate_text(1, gap)} " * 500 for gap in gaps]
    rows = sorted(scan_licenses(create_texts_df(spark, texts)).collect())
    for row, gap in zip(rows, gaps, strict=True):
        starts = range(0, 500 * (4 + gap), 4 + gap)
        assert [match[:3] for match in row.matches] == [
            (start, start + 4, "MIT") for start in starts
        ]


def test_notice_with_swapped_halves_is_a_single_match(spark):
    words = [f"word{i}" for i in range(40)]
    licenses = [License("Test", "permissive", (" ".join(words),))]
    result_df = scan_licenses(
        create_texts_df(spark, [" ".join(words[20:] + words[:20])]), licenses
    )
    assert result_df.first().matches == [(0, 40, "Test", "permissive", 36 / 38)]


def test_preserves_edge_case_rows_and_detects_trailing_notices(odd):
    result_df = scan_licenses(odd)
    assert collect_sorted_rows(result_df.drop("doc_id")) == [([], [])] * odd.count()
    licensed_df = odd.selectExpr("* EXCEPT (text)", "text || ' CC0 1.0' AS text")
    assert collect_sorted_rows(
        scan_licenses(licensed_df)
        .where("licenses != array('CC0-1.0')")
        .select("doc_id")
    ) == [(1,)]


def test_rows_with_duplicate_ids_are_scanned_independently(spark):
    rows = [
        (doc_id, text)
        for doc_id in (1, None)
        for text in ("Released under the MIT License.", generate_text(1, 20), None)
    ]
    result_df = scan_licenses(
        create_local_df(spark, rows, "doc_id bigint, text string")
    )
    license_names_df = result_df.selectExpr("doc_id", "array_join(licenses, ',')")
    assert collect_sorted_rows(license_names_df) == [
        (doc_id, name) for doc_id in (1, None) for name in ("", "", "MIT")
    ]


def test_rejects_template_shorter_than_a_shingle(odd):
    with pytest.raises(ValueError, match="shingle"):
        scan_licenses(odd, [License("Test", "permissive", ("too short",))])


def test_detects_exactly_the_licenses_in_sample_corpus(spark, sample_dir):
    notices = {
        "Apache-2.0": "apache license, version 2.0",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        "GPL-3.0": "gnu general public license, version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "under the mit license",
    }
    documents = pd.read_parquet(f"{sample_dir}/documents.parquet").itertuples()
    expected = {
        row.doc_id: [
            name for name, notice in notices.items() if notice in row.text.lower()
        ]
        for row in documents
    }
    assert (
        dict(
            queries.document_licenses(spark, sample_dir)
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )
