"""Tests for benchmark decontamination. All questions and the people named in them are fictional."""

import pandas as pd
import pyarrow as pa
import pytest

from placecast.llm import queries, ragged
from placecast.llm.decontamination import decontaminate, flag_contamination
from placecast.llm.templates import Templates
from placecast.sources.tables import create_local_df
from tests.helpers import collect_sorted_rows
from tests.llm.made_up_corpus import (
    generate_text,
    create_texts_df,
    with_conflicting_columns,
)

QUESTION = "Mara buys 12 kg of flour for $30 and gives 5 kg to Odell. How many kg of flour does Mara have left?"
PERTURBED_QUESTION = "Ines buys 7.5 pounds of flour for €9 and gives two pounds to Ravi. How many pounds of flour does Ines have left?"
CASES = {
    QUESTION: [(1, "verbatim")],
    QUESTION.upper().replace(" ", "!!\n"): [(1, "verbatim")],
    QUESTION.lower(): [(1, "verbatim")],
    QUESTION[: QUESTION.index("How")]: [(1, "verbatim")],
    QUESTION.replace("does Mara", "does Zed"): [(1, "verbatim")],
    PERTURBED_QUESTION: [(1, "reparameterised")],
    PERTURBED_QUESTION.replace("does Ines", "does Zed"): [(1, "inconsistent")],
    PERTURBED_QUESTION.replace("Ravi", "Ines"): [(1, "inconsistent")],
    PERTURBED_QUESTION.replace("many pounds", "many miles"): [(1, "inconsistent")],
    PERTURBED_QUESTION.replace("flour", "sand").replace("gives", "owes"): [],
    "How many kg of flour does Mara have left?": [],
    "what is 8 times 1,000": [(2, "reparameterised")],
    "what is 8 plus 9": [],
    "yes indeed": [],
    " ".join(map(str, range(100, 120))): [],
    " ".join(map(str, range(20))): [(5, "verbatim")],
}


@pytest.fixture(scope="module")
def items(spark):
    rows = [
        (1, QUESTION),
        (1, QUESTION),
        (2, "What is 17 times 3?"),
        (3, "Yes indeed"),
        (4, None),
    ]
    rows += [(5, " ".join(map(str, range(20)))), (None, generate_text(8, 30))]
    rows += [(6, generate_text(6, 60_000)[-200:]), (7, generate_text(10, 40, "cc"))]
    return with_conflicting_columns(
        create_local_df(spark, rows, "item_id bigint, text string")
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_classifies_overlaps_as_verbatim_reparameterised_or_inconsistent(spark, items):
    texts = [
        f"{generate_text(100 + i, 25)} {case} {generate_text(200 + i, 25)}"
        for i, case in enumerate(CASES)
    ]
    rows = sorted(flag_contamination(create_texts_df(spark, texts), items).collect())
    assert {
        case: [overlap[:2] for overlap in row.overlaps]
        for case, row in zip(CASES, rows, strict=True)
    } == CASES
    for row, expected in zip(rows, CASES.values(), strict=True):
        assert row.item_ids == [
            item_id for item_id, match_type in expected if match_type != "inconsistent"
        ]
        assert row.contaminated == bool(row.item_ids)
    assert rows[0].overlaps[0][2:] == (25, 24)


def make_number_sequence(start, count):
    return ", ".join(map(str, range(start, start + count)))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_number_and_name_lists_count_towards_coverage_and_consistency(spark):
    mean_question = "What is the mean of 12, 15, 18, 22, 30, 41, 47, 53?"
    names_question = (
        "Who is the oldest of Mara, Odell, Ines, Ravi, Zed, Uma, Finn, Lio?"
    )
    prompt = "put the following values in order and report their median"
    items = [
        mean_question,
        names_question,
        f"{prompt} {make_number_sequence(100, 60)}",
        f"{make_number_sequence(200, 20)} has what range",
        make_number_sequence(300, 14),
    ]
    cases = {
        mean_question.replace("12", "13"): [(0, "reparameterised", 0, 13)],
        mean_question.replace("30", "31"): [(0, "reparameterised", 0, 13)],
        f"{generate_text(1, 25)} What is the mean of {make_number_sequence(1, 8)}? {generate_text(2, 25)}": [
            (0, "reparameterised", 25, 13)
        ],
        f"What is the mean of {make_number_sequence(1, 7)}, 1?": [
            (0, "inconsistent", 0, 13)
        ],
        f"What is the mean of {make_number_sequence(1, 7)} and more?": [],
        "Who is the oldest of Ada, Bo, Cy, Dee, Eli, Fay, Gus, Hal?": [
            (1, "reparameterised", 0, 13)
        ],
        f"{prompt} {make_number_sequence(500, 60)}": [(2, "reparameterised", 0, 70)],
        f"{prompt} {make_number_sequence(500, 30)}": [(2, "reparameterised", 0, 40)],
        f"{prompt} {make_number_sequence(500, 59)}, 500": [(2, "inconsistent", 0, 70)],
        f"{make_number_sequence(500, 15)} has what range": [
            (3, "reparameterised", 0, 18)
        ],
        f"{make_number_sequence(500, 10)} or {make_number_sequence(600, 9)} has what range": [
            (3, "reparameterised", 0, 22)
        ],
        f"{make_number_sequence(100, 8)}, {make_number_sequence(500, 8)}": [],
        f"{make_number_sequence(300, 10)}, {make_number_sequence(500, 4)}": [
            (4, "reparameterised", 0, 14)
        ],
        make_number_sequence(500, 80): [],
    }
    benchmark_df = create_local_df(
        spark, list(enumerate(items)), "item_id bigint, text string"
    )
    rows = sorted(
        flag_contamination(create_texts_df(spark, list(cases)), benchmark_df).collect()
    )
    assert {case: row.overlaps for case, row in zip(cases, rows, strict=True)} == cases


@pytest.mark.parametrize(
    "text", [" kg ".join(map(str, range(50))), generate_text(1, 50).title()]
)
def test_number_and_name_lists_produce_unique_template_hashes(text):
    templates = Templates(pa.array([text]))
    starts = ragged.window_starts(templates.bounds, 8)
    hashes = [
        value
        for _, window_hashes in templates.windows(starts, 8)
        for value in window_hashes
    ]
    assert len(hashes) == len(set(hashes)) == len(starts)


def test_highly_repetitive_text_is_fully_scanned(spark):
    benchmark_df = create_local_df(
        spark, [(1, "ha " * 30), (2, QUESTION)], "item_id bigint, text string"
    )
    texts = [
        "ha " * 300_000 + PERTURBED_QUESTION + " ha" * 300_000,
        "ho " * 9 + f"{QUESTION} " * 20_000,
    ]
    flagged_df = flag_contamination(create_texts_df(spark, texts), benchmark_df)
    assert [row.overlaps for row in sorted(flagged_df.collect())] == [
        [(1, "verbatim", 0, 30), (2, "reparameterised", 300_000, 24)],
        [(2, "verbatim", 9, 24)],
    ]


def test_checks_full_text_of_each_edge_case_row(odd, items):
    flagged_df = flag_contamination(odd, items)
    assert flagged_df.count() == odd.count()
    assert collect_sorted_rows(flagged_df.where("contaminated").select("doc_id")) == [
        (-9,),
        (6,),
        (8,),
        (8,),
        (None,),
    ]
    clean_df = decontaminate(odd, items)
    assert clean_df.columns == odd.columns
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        odd.where("doc_id NOT IN (-9, 6, 8)")
    )


def test_keeps_clean_row_that_shares_id_with_contaminated_row(spark, items):
    df = create_local_df(
        spark,
        [(1, QUESTION), (1, "other"), (None, QUESTION), (None, None)],
        "doc_id int, text string",
    )
    assert collect_sorted_rows(decontaminate(df, items)) == [(1, "other"), (None, None)]


def test_empty_benchmark_removes_no_rows(odd, items):
    assert decontaminate(odd, items.limit(0)).count() == odd.count()


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample_dir
):
    documents_pdf, benchmark_pdf = (
        pd.read_parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    expected = {
        doc.doc_id: [
            item.item_id
            for item in benchmark_pdf.itertuples()
            if item.text.upper() in doc.text.upper()
        ]
        for doc in documents_pdf.itertuples()
    }
    assert any(expected.values())
    assert (
        dict(
            queries.benchmark_contamination(spark, sample_dir)
            .select("doc_id", "item_ids")
            .collect()
        )
        == expected
    )
