import pytest

import corpus_pipeline
from fieldtally.llm.token_files import read_token_files
from fieldtally.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_low_quality_text,
    make_edge_case_rows,
    make_prose,
)
from tests.support import NO_BROADCAST, to_multiset, settings

CLEAN_ROWS = [
    (n, make_prose(n, 100, lang), lang, "web")
    for n in range(200)
    for lang in ["de" if n % 5 == 0 else "en"]
]
LOW_QUALITY_ROWS = [(n, make_low_quality_text(n)) for n in range(300, 312)]
DUPLICATE_ROWS = [
    (400, CLEAN_ROWS[1][1]),
    (401, f"{CLEAN_ROWS[2][1]} And one more line."),
]
CONTAMINATED_ROW = (500, f"{make_prose(500)} {make_prose(600, 12)}")


def write_tables(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(
        [(n, 1) for n in range(100)] + [(None, None)], "doc_id bigint, quality int"
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, make_prose(600, 12))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_rows_with_and_without_broadcast_joins(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        spark,
        tmp_path,
        [
            *CLEAN_ROWS,
            *LOW_QUALITY_ROWS,
            *DUPLICATE_ROWS,
            CONTAMINATED_ROW,
            *make_edge_case_rows(),
        ],
    )
    docs, removed_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, data_dir), name)
        assert output_df.dtypes == docs.dtypes and not to_multiset(
            output_df
        ) - to_multiset(docs)
        removed_ids[name], docs = {
            row[0] for row in to_multiset(docs) - to_multiset(output_df)
        }, output_df
    assert removed_ids["quality_rules"] == {
        *range(300, 312),
        *range(9001, 9007),
        9008,
        None,
    }
    assert removed_ids["near_duplicates"] == {400, 401, 9009}
    assert removed_ids["decontamination"] == {500}
    assert not removed_ids["mixing"] & set(range(0, 200, 5))
    assert len(removed_ids["mixing"]) == pytest.approx(95, abs=20)

    monkeypatch.setattr("fieldtally.llm.documents.BROADCAST_DECISIONS", -1)
    with settings(spark, NO_BROADCAST):
        index_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/tokens")
    stored_df = read_token_files(spark, f"{data_dir}/tokens")
    assert (
        to_multiset(index_df.select("doc_id"))
        == to_multiset(stored_df.select("doc_id"))
        == to_multiset(docs.select("doc_id"))
    )


def test_handles_empty_input(spark, tmp_path):
    index_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert (
        index_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and index_df.collect() == []
    )


def test_failed_run_resumes_after_last_committed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_tables(spark, tmp_path, CLEAN_ROWS[:12])
    work_folder = f"{tmp_path}/work"
    calls = []

    def run_with_filters(input_dir, **conditions):
        def make_stage(name):
            def apply_filter(spark, docs, sf_dir):
                calls.append(name)
                return docs.filter(conditions[name])

            return name, apply_filter

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [*map(make_stage, conditions), corpus_pipeline.STAGES[-1]],
        )
        return corpus_pipeline.run(spark, input_dir, work_folder=work_folder)

    with pytest.raises(Exception, match="stopped while writing"):
        run_with_filters(
            data_dir,
            even="doc_id % 2 = 0",
            low="if(doc_id < 10, true, raise_error('stopped while writing'))",
        )
    index_df = run_with_filters(data_dir, even="doc_id % 2 = 0", low="doc_id < 6")
    assert calls == ["even", "low", "low"]
    assert sorted(row.doc_id for row in index_df.collect()) == [0, 2, 4]

    with pytest.raises(ValueError, match="belongs to a run over"):
        run_with_filters(
            write_tables(spark, tmp_path / "other", CLEAN_ROWS[:3]), even="true"
        )
