import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from lineloom.llm import plans
from lineloom.llm.__main__ import main
from lineloom.llm.html_extraction import main_text
from lineloom.scratch import materialize_as_parquet
from tests.llm.texts import (
    documents,
    replace_words,
    generate_text,
    make_dirty_rows,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import Stop, collect_multiset, find_plan_functions


def test_each_stage_processes_previous_stage_output(spark, sample):
    original = generate_text(300, "original")
    extra_texts = {
        200: original,
        201: replace_words(original, 2, 0),
        202: generate_text(60, "spaced"),
        203: generate_text(60, "spaced") + "\n",
        204: " | ".join(words(80, "table")),
    }
    rows = [
        *make_dirty_rows(),
        *[(doc_id, text, "en", "web") for doc_id, text in extra_texts.items()],
    ]
    docs = input_df = with_conflicting_columns(documents(spark, rows))
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialize_as_parquet(stage(spark, docs, sample))
        id_counts[name] = {
            doc_id: count
            for (doc_id,), count in collect_multiset(docs, "doc_id").items()
        }

    deduped_counts = {9: 1, 100: 1, 101: 2, None: 2, 200: 1, 203: 1}
    assert id_counts["quality"] == deduped_counts | {22: 1, 100: 3, 201: 1, 202: 1}
    assert id_counts["exact_dedup"] == deduped_counts | {201: 1}
    assert id_counts["near_dedup"] == deduped_counts
    assert id_counts["mixing"] == {
        doc_id: 3 * count for doc_id, count in deduped_counts.items()
    } | {9: 1}
    packed_counts = collect_multiset(docs.filter("start = 0"), "doc_id")
    assert packed_counts == {
        (doc_id,): count for doc_id, count in id_counts["mixing"].items()
    }


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, sample, store, monkeypatch
):
    def make_filter(condition):
        return lambda spark, docs, tables_dir: docs.filter(condition)

    def crash(*_):
        raise Stop

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("a", make_filter("doc_id < 5")), ("b", crash)]
    )
    with pytest.raises(Stop):
        corpus_pipeline.run(spark, sample, store)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("a", crash), ("b", make_filter("doc_id > 2"))]
    )
    assert collect_multiset(corpus_pipeline.run(spark, sample, store), "doc_id") == {
        (3,): 1,
        (4,): 1,
    }


def test_cli_runs_plan(spark, sample, store, monkeypatch):
    monkeypatch.setattr("lineloom.llm.__main__.build_session", lambda: spark)
    main(["page_texts", sample, store])
    assert collect_multiset(spark.read.parquet(store)) == collect_multiset(
        plans.page_texts(spark, sample)
    )


def test_empty_tables_produce_empty_results(spark, tmp_path):
    tables_dir = write_corpus(tmp_path)
    jobs = [corpus_pipeline.run, *find_plan_functions(plans)]
    with ThreadPoolExecutor(4) as pool:
        assert (
            list(pool.map(lambda job: job(spark, tables_dir).collect(), jobs))
            == [[]] * 11
        )


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    worker_script = (
        "import pickle, sys; print(pickle.load(sys.stdin.buffer)('<p>shipped</p>'))"
    )
    pickled_fn = cloudpickle.dumps(main_text)
    command = [sys.executable, "-I", "-c", worker_script]
    assert (
        subprocess.check_output(command, input=pickled_fn, cwd=tmp_path).strip()
        == b"shipped"
    )
