import pytest

from demandgrid.llm.line_dedup import drop_common_lines
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import get_physical_plan


def run_line_dedup(docs_df, **options):
    result_df = drop_common_lines(docs_df, **options).select(
        "text", "n_lines", "n_dropped", "doc_id"
    )
    return [tuple(row[:3]) for row in result_df.orderBy("doc_id", "text").collect()]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_drops_lines_that_reach_document_frequency_threshold(
    spark, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    texts = [
        "Menu\nown\n\ntwice\nÉté",
        "first\n\t MENU\r\n\ntwice\ntwice\nmenu\nété\n",
        "menu",
        "\u00a0menu\n \nÉté",
        None,
        "",
    ]
    assert run_line_dedup(documents(spark, texts), min_documents=3) == [
        ("own\n\ntwice\nÉté", 5, 1),
        ("first\n\ntwice\ntwice\nété\n", 8, 2),
        ("", 1, 1),
        ("\u00a0menu\n \nÉté", 3, 0),
        ("", 1, 0),
        ("", 1, 0),
    ]


def test_optionally_drops_documents_emptied_by_deduplication(spark):
    docs_df = documents(spark, ["a b", " a b\r\n\n\t\nA B", "a b\n\u00a0", " ", None])
    actual = run_line_dedup(docs_df, min_documents=2, keep_emptied=False)
    assert actual == [("\u00a0", 2, 1), (" ", 1, 0), ("", 1, 0)]


def test_keeps_lines_shorter_than_min_length(spark):
    docs_df = documents(spark, ["}\nfooter\na", "}\nfooter\nb"])
    assert run_line_dedup(docs_df, min_documents=2, min_length=2) == [
        ("}\na", 3, 1),
        ("}\nb", 3, 1),
    ]


def test_document_frequency_counts_duplicate_rows_once_and_includes_null_ids(spark):
    docs_df = documents(spark, ["x\na", "b\nx", "y", "y"], [None, None, 1, 1])
    assert run_line_dedup(docs_df, min_documents=2) == [
        ("a", 2, 1),
        ("b", 2, 1),
        ("y", 1, 0),
        ("y", 1, 0),
    ]


def test_handles_document_with_many_lines(spark):
    unique_lines = [f"line {line_no}" for line_no in range(60_000)]
    docs_df = documents(spark, ["\nfooter\n".join(unique_lines), "footer"])
    assert run_line_dedup(docs_df, min_documents=2)[0] == (
        "\n".join(unique_lines),
        119_999,
        59_999,
    )


def test_preserves_other_columns_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(documents(spark, ["a\nb", "a\nc"]))
    result_df = drop_common_lines(docs_df, min_documents=2, with_counts=False)
    assert (
        "Python" not in get_physical_plan(result_df)
        and result_df.columns == docs_df.columns
    )
    assert {(row.text, *set(row[2:])) for row in result_df.collect()} == {
        ("b", "mine"),
        ("c", "mine"),
    }
    assert run_line_dedup(docs_df, min_documents=2) == [("b", 2, 1), ("c", 2, 1)]
    assert not run_line_dedup(docs_df.limit(0))
