import re

import pytest

from fieldtally.llm.decontamination import (
    MAX_AUTOMATON_CHARS,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import documents, ascii_lower, make_edge_case_rows, make_prose
from tests.support import to_multiset, get_query_plan

# Synthetic benchmark items.
BENCHMARK_ITEMS = [(n, make_prose(n, 25)) for n in (2, 10)] + [
    (3, "One"),
    (4, None),
    (5, " ?! "),
    (None, "é é"),
    (6, "a a a"),
]


def reference_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination(text):
    words = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = reference_tokenize(item_text)
        ngram_size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in range(len(words) if ngram_size else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        ",".join(sorted(map(str, matched_ids - {None}))),
    )


@pytest.mark.parametrize("automaton_chars", [MAX_AUTOMATON_CHARS, 900])
def test_contamination_matches_reference_with_one_or_multiple_automata(
    spark, automaton_chars
):
    first_words = reference_tokenize(BENCHMARK_ITEMS[0][1])
    second_words = reference_tokenize(BENCHMARK_ITEMS[1][1])
    texts = [
        f"{make_prose(50)} {'--'.join(first_words).upper()}\n{make_prose(51)} {' '.join(second_words[3:14])}",
        " ".join(first_words[:9]),
        " ".join(first_words[:10]) + "s",
        " ".join(first_words[:10] * 2),
        "a a, a a b a a",
        "é é none",
    ]
    rows = [*enumerate(texts), (0, texts[0]), *make_edge_case_rows()]
    benchmark = spark.createDataFrame(
        [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[2]], "item_id bigint, text string"
    )
    result = find_contamination(
        documents(spark, rows), benchmark, automaton_chars=automaton_chars
    )
    summary = result.selectExpr(
        "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')"
    )
    assert to_multiset(summary) == to_multiset(
        (row[0], *reference_contamination(row[1])) for row in rows
    )


def test_spans_locate_questions_and_answers_in_original_text(spark):
    text = "😀 Quiz:  WHAT is\n6*7? They say... forty-two!"
    benchmark = spark.createDataFrame(
        [("q1", "What is 6 * 7?", "Forty two")], "item_id string, q string, a string"
    )
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    result = find_contamination(docs, benchmark, fields=["q", "a"])
    (row,) = result.collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "WHAT is\n6*7",
        "forty-two",
    ]
    assert (row.n_words, row.n_hit, row.item_ids) == (10, 6, ["q1"])
    assert "Exchange" not in get_query_plan(result)


@pytest.mark.parametrize("automaton_chars", [MAX_AUTOMATON_CHARS, 900])
def test_drop_contaminated_preserves_clean_rows_without_shuffle(
    spark, tmp_path, automaton_chars
):
    item_words = reference_tokenize(BENCHMARK_ITEMS[1][1])
    rows = [
        (1, " ".join(item_words[:9])),
        (2, f"{make_prose(50)} {'-'.join(item_words[-10:]).upper()}"),
        *make_edge_case_rows(),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string")
    clean_docs = drop_contaminated(docs, benchmark, automaton_chars=automaton_chars)
    assert clean_docs.columns == docs.columns
    assert (
        to_multiset(clean_docs)
        == to_multiset(
            row for row in docs.collect() if not reference_contamination(row.text)[1]
        )
        != to_multiset(docs)
    )
    assert "Exchange" not in get_query_plan(clean_docs)


def test_empty_tables(spark):
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string")
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    result = find_contamination(documents(spark, [(1, "One two")]), benchmark.limit(0))
    assert to_multiset(result.select("n_words", "n_hit")) == to_multiset([(2, 0)])
    assert drop_contaminated(documents(spark, []), benchmark).collect() == []
    assert (
        drop_contaminated(
            documents(spark, [(1, "One two")]), benchmark.limit(0)
        ).count()
        == 1
    )
