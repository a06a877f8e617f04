"""Test the quality rules at their threshold boundaries."""

from __future__ import annotations

from pyspark.sql.functions import col, concat, lit, parse_url

from cardsieve.llm.line_quality import (
    STATISTICS,
    apply_quality_rules,
    compute_text_statistics,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support.compare import assert_same_rows


def test_computes_text_statistics(spark):
    eight_words = "a b c d e f g h"
    expected = {
        "": (0, 0, 0, 0, 0),
        "#é |\x0b<\n \n \n#é |\x0b<": (4, 10, 6, 1, 0),
        f"{eight_words} x {eight_words}": (17, 17, 0, 0, 16),
        f"{eight_words}\n{eight_words[:-1]}x": (16, 16, 0, 0, 0),
        "y " + 9 * "z ": (10, 10, 0, 0, 9),
        50_000 * "spam ": (50_000, 200_000, 0, 0, 50_000),
    }
    docs = documents(spark, list(enumerate(expected))).select(
        "text", compute_text_statistics(col("text")).alias("s")
    )
    result_df = docs.select("text", *(f"s.{name}" for name in STATISTICS))
    assert_same_rows(result_df, [(text, *values) for text, values in expected.items()])


def test_removes_lines_by_per_host_frequency(crowded):
    def make_page(doc_id: int, n_words: int, host: str | None) -> tuple:
        return (
            doc_id,
            f"{generate_text(doc_id, n_words)}\n\n  Page {doc_id}  OF our site",
            host,
        )

    rows = [make_page(n, 20, None) for n in range(300)] + [make_page(300, 19, None)]
    rows += [make_page(n, 20, "six") for n in range(400, 406)] + [
        (n, generate_text(n, 20), "six") for n in range(406, 412)
    ]
    rows += [make_page(n, 20, "small") for n in range(500, 504)]
    rows += [(n, generate_text("copy", 20), "copies") for n in range(600, 900)]
    result_df = apply_quality_rules(documents(crowded, rows))

    def make_expected_row(doc_id: int, text: str, host: str | None) -> tuple:
        if host in (None, "small"):
            return doc_id, text.rpartition("\n")[0], 1, 5, doc_id != 300
        return doc_id, text, 0, 0, True

    columns = ("doc_id", "text", "n_removed_lines", "n_removed_words", "kept")
    assert_same_rows(
        result_df.select(*columns), [make_expected_row(*row) for row in rows]
    )


def test_flags_mostly_boilerplate_documents_as_depleted(spark):
    rows = [
        (n, f"{generate_text('menu', 90)}\n{generate_text(n, 26 + n)}")
        for n in range(8)
    ]
    host = parse_url(concat(lit("https://example.org/"), "doc_id"), lit("HOST"))
    result_df = apply_quality_rules(documents(spark, rows), host).select(
        "doc_id", "base_failed", "depleted"
    )
    assert_same_rows(result_df, [(n, False, n < 4) for n in range(8)])


def test_handles_edge_case_rows(spark):
    result_df = apply_quality_rules(documents(spark, make_edge_case_rows()))
    expected = [
        (doc_id, text or "", len(text or "") > 100, "extra")
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert_same_rows(result_df.select("doc_id", "text", "kept", "key"), expected)
    assert apply_quality_rules(documents(spark, [])).isEmpty()
