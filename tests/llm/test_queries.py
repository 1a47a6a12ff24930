import hashlib
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pytest

from fieldtally.llm import queries
from tests.llm.corpus import documents
from tests.llm.test_near_duplicates import reference_duplicate_groups
from tests.llm.test_token_files import reference_token_ids
from tests.support import to_multiset, read_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.shared_line_removal, queries.SHARED_LINE_REMOVAL_SQL),
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["lines", "contamination"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{medium_dir}/{name}.parquet'")
    result_df = query(spark, medium_dir)
    expected = connection.sql(sql)
    assert result_df.columns == expected.columns
    assert to_multiset(result_df) == to_multiset(expected.fetchall())


def test_near_duplicate_groups_match_brute_force_reference(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")]
    assert to_multiset(queries.near_duplicate_groups(spark, small_dir)) == to_multiset(
        reference_duplicate_groups(rows)
    )


def test_token_index_matches_reference_encoding(spark, small_dir):
    rows = sorted(read_rows(small_dir, "documents"), key=lambda row: row["doc_id"])
    expected = []
    offset = 0
    for row, token_ids in zip(rows, reference_token_ids(row["text"] for row in rows)):
        expected.append(
            (
                row["doc_id"],
                offset,
                len(token_ids),
                zlib.crc32(np.array(token_ids, "<u4")),
            )
        )
        offset += len(token_ids)
    assert to_multiset(queries.token_index(spark, small_dir)) == to_multiset(expected)


def test_quality_scores_predict_held_out_labels(spark, medium_dir, tmp_path):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")
    }
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    corrupted_labels = [
        (doc_id, 1 - label if doc_id in held_out_ids else label)
        for doc_id, label in true_labels.items()
    ]
    spark.createDataFrame(corrupted_labels, "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(Path(medium_dir, "documents.parquet"))
    scored_rows = [
        row
        for row in queries.quality_scores(spark, str(tmp_path)).collect()
        if row.doc_id in true_labels
    ]
    assert {row.doc_id for row in scored_rows if row.held_out} == held_out_ids
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in scored_rows
                if row.held_out
            ]
        )
        >= 0.95
    )


def test_quality_verdicts_agree_with_labels(spark, medium_dir):
    kept_by_id = {
        row.doc_id: row.kept
        for row in queries.quality_verdicts(spark, medium_dir).collect()
    }
    labels = read_rows(medium_dir, "labels")
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if row["quality"] == 1])
        >= 0.97
    )
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if row["quality"] == 0])
        <= 0.1
    )


def test_mixture_rates_match_language_weights(spark, medium_dir):
    rates = queries.mixture_rates(spark, medium_dir).toPandas()
    config = queries.LANGUAGE_MIXTURE
    for language, weight in config.weights.items():
        expected_tokens = (
            rates["rate"] * rates["n_tokens"] * rates[f"p_{language}"]
        ).sum()
        assert expected_tokens / rates["n_tokens"].sum() == pytest.approx(
            weight * config.size, rel=0.01
        )


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, small_dir
):
    scores = queries.language_model_scores(spark, small_dir).toPandas()
    assert list(scores["held_out"]) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in scores["doc_id"]
    ]
    assert (
        scores.query("held_out")["score"].sum()
        > scores.query("held_out")["base_score"].sum()
    )


def test_secret_spans_are_listed_and_counted(spark, tmp_path):
    # These credentials are fake.
    text = f"é token={'0f' * 16} and Zq8LmW2xT7bKc4VhN9sRd1YgP6uJ"
    documents(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pattern_spans = "assign:2:40,hex:8:40"
    assert to_multiset(queries.secret_spans(spark, str(tmp_path))) == to_multiset(
        [
            (
                1,
                1,
                0,
                1,
                hashlib.sha256(pattern_spans.encode()).hexdigest(),
                f"{pattern_spans},random:45:73",
            ),
            (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
        ]
    )


def test_assignment_spans_start_at_keyword_and_sort_by_start_offset(spark, tmp_path):
    # These credentials are fake.
    spans_by_text = {
        '😀 "Password" : "abcdefgh" token=short': "assign:3:24",
        f"{'0' * 31}api_key=AKIA{'B' * 12}": "hex:0:32,assign:31:55,access:39:55",
    }
    documents(spark, enumerate(spans_by_text)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    for row, pattern_spans in zip(results, spans_by_text.values(), strict=True):
        assert row.base_sha256 == hashlib.sha256(pattern_spans.encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if not span.startswith("random")
        ] == pattern_spans.split(",")
