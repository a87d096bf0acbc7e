"""Test the corpus jobs and pipeline on sample tables and empty tables."""

import html
import random
import re
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from starcast.llm import jobs, jobs_sql
from starcast.llm.__main__ import main
from starcast.llm.corpus import read_corpus_table
from starcast.sources.scratch import materialize
from tests.llm.corpora import (
    assert_passthrough_preserved,
    make_documents_df,
    sort_rows,
    generate_text,
    with_passthrough_columns,
)
from tests.llm.test_suffix_dedup import brute_force_substring_dedup
from tests.support import assert_tables_equal, parametrize_jobs, run_sql

TABLES = ("documents", "pages", "labels", "benchmark")
REFERENCE_SQL = {
    jobs.deduplicated_lines: jobs_sql.DEDUPLICATED_LINES,
    jobs.best_matches: jobs_sql.BEST_MATCHES,
    jobs.benchmark_leaks: jobs_sql.BENCHMARK_LEAKS,
}


def read_arrow_tables(data_dir) -> dict[str, pa.Table]:
    return {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in TABLES}


@pytest.fixture(scope="module")
def results_of_nothing(for_every_job, small_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, table in read_arrow_tables(small_dir).items():
        pq.write_table(table[:0], empty_dir / f"{name}.parquet")
    return for_every_job(
        "results_of_nothing", lambda spark, job: job(spark, str(empty_dir)).collect()
    )


@parametrize_jobs([*jobs.JOBS, corpus_pipeline.run])
def test_empty_input_returns_empty_result(results_of_nothing, job):
    assert results_of_nothing[job].result() == []


@parametrize_jobs(REFERENCE_SQL)
def test_results_match_reference_sql(spark, small_dir, job):
    assert_tables_equal(
        job(spark, small_dir),
        run_sql(small_dir, REFERENCE_SQL[job], **read_arrow_tables(small_dir)),
    )


@parametrize_jobs([jobs.deduplicated_lines, jobs.url_verdicts, jobs.source_mix])
def test_plans_have_no_python_udfs_or_nested_loop_joins(
    spark, small_dir, monkeypatch, job
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    materialize(job(spark, small_dir), "result")
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


def test_cli_repeated_passages_output_matches_brute_force(spark, small_dir, tmp_path):
    main(["repeated_passages", small_dir, f"{tmp_path}/out"])
    rows = [
        (row["doc_id"], row["text"])
        for row in read_arrow_tables(small_dir)["documents"].to_pylist()
    ]
    expected = (
        (*stats, sha256(deduped_bytes).hexdigest())
        for *stats, deduped_bytes in brute_force_substring_dedup(rows, 200)
    )
    assert sort_rows(spark.read.parquet(f"{tmp_path}/out").collect()) == sort_rows(
        expected
    )


def test_language_id_is_accurate_on_holdout_set(spark, medium_dir):
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    predictions = (
        jobs.document_languages(spark, medium_dir).join(docs_df, "doc_id").toPandas()
    )
    assert (
        0.15 < predictions.held_out.mean() < 0.25
        and predictions.score.between(0, 1).all()
    )
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.99


def test_toxicity_is_accurate_on_holdout_set_without_label_leakage(
    spark, medium_dir, tmp_path
):
    tables = read_arrow_tables(medium_dir)
    scores = jobs.toxicity_scores(spark, medium_dir).toArrow()
    predictions = scores.join(tables["labels"], "doc_id", join_type="inner").to_pandas()
    assert (predictions.toxic == predictions.predicted)[
        predictions.held_out
    ].mean() > 0.95

    predictions["toxic"] ^= predictions.held_out
    predictions[["doc_id", "toxic"]].to_parquet(tmp_path / "labels.parquet")
    pq.write_table(
        tables["documents"].select(["doc_id", "text"]), tmp_path / "documents.parquet"
    )
    assert_tables_equal(jobs.toxicity_scores(spark, str(tmp_path)), scores)


def test_extracts_exact_article_text_from_sample_pages(spark, medium_dir):
    expected = {}
    for page in read_arrow_tables(medium_dir)["pages"].to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        expected[page["page_id"]] = "\n".join(filter(None, lines))
    rows = jobs.page_texts(spark, medium_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    texts = {doc_id: generate_text(rng, 60) for doc_id in range(40)}
    long_text = generate_text(rng, 20_000)
    question = generate_text(rng, 12)
    texts |= {
        40: None,
        41: "",
        42: "12 34",
        43: "только другой алфавит",
        None: generate_text(rng, 60),
    }
    texts |= {
        50: texts[0],
        51: f"{texts[1]}\nthing ering",
        60: long_text,
        61: f"{long_text} th",
    }
    texts |= {70: f"{generate_text(rng, 30)} {question.upper()}"}
    rows = [
        (
            doc_id,
            text,
            None if doc_id in (7, 43) else "en",
            None if doc_id in range(10) else "a",
        )
        for doc_id, text in texts.items()
    ]
    pq.write_table(
        pa.table({"item_id": [1], "text": [question]}), tmp_path / "benchmark.parquet"
    )
    docs_df = with_passthrough_columns(
        make_documents_df(spark, [*rows, rows[5]]).selectExpr("*", "0L AS n_chars")
    )

    dropped_ids_per_stage = []
    counts_before = Counter(row.doc_id for row in docs_df.collect())
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        assert output_df.dtypes == docs_df.dtypes
        counts_after = Counter(row.doc_id for row in output_df.collect())
        dropped_ids_per_stage.append(sorted((counts_before - counts_after).elements()))
        docs_df, counts_before = output_df, counts_after
    assert dropped_ids_per_stage == [[40, 41, 42, 43], [50], [5, 61], [70]]
    assert docs_df.where("doc_id = 51").select("text", "n_chars").first() == (
        "thing ering",
        11,
    )

    mixed_rows = corpus_pipeline.mix_sources(spark, docs_df, str(tmp_path)).collect()
    assert set(
        Counter(row.doc_id for row in mixed_rows if row.source is None).values()
    ) == {3}
    assert_passthrough_preserved(mixed_rows)
