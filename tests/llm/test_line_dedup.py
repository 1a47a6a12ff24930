from collections import Counter
from string import whitespace

import pytest

from fieldtally.llm.line_dedup import drop_shared_lines
from tests.llm.corpus import documents, ascii_lower, make_edge_case_rows
from tests.support import NO_BROADCAST, to_multiset, get_query_plan, settings


def reference_line_dedup(rows, min_documents):
    def normalize(line):
        return ascii_lower(line).strip(whitespace)

    distinct_docs = {(doc_id, text or "") for doc_id, text, *_ in rows}
    doc_frequency = Counter(
        line_key
        for _, text in distinct_docs
        for line_key in set(map(normalize, text.split("\n")))
    )
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line) or doc_frequency[normalize(line)] < min_documents
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def test_drops_lines_at_document_frequency_threshold(spark):
    rows = [
        (1, "Menu\nfirst\n\nÉ"),
        (2, " MENU\t\r\nsecond\n\né\nmenu"),
        (3, "menu"),
        (4, "é\né\n\nonly\nonly\nonly"),
    ]
    assert to_multiset(
        drop_shared_lines(documents(spark, rows), min_documents=3)
    ) == to_multiset(
        [
            (1, 4, 1, "first\n\nÉ"),
            (2, 5, 2, "second\n\né"),
            (3, 1, 1, ""),
            (4, 6, 0, rows[3][1]),
        ]
    )


@pytest.mark.parametrize("overrides", [{}, NO_BROADCAST])
def test_matches_reference_on_edge_cases_and_skewed_lines(spark, overrides):
    rows = [
        *make_edge_case_rows(),
        *((n, f"Accept cookies\nline {n % 200}\n{n}") for n in range(300)),
    ]
    with settings(spark, overrides):
        cleaned = drop_shared_lines(documents(spark, rows), min_documents=2)
        assert to_multiset(cleaned) == to_multiset(reference_line_dedup(rows, 2))
        assert "Arrow" not in get_query_plan(
            cleaned
        ) and "Python" not in get_query_plan(cleaned)


def test_empty_table(spark):
    assert drop_shared_lines(documents(spark, [])).collect() == []
