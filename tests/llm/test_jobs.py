from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stallbook.llm import jobs
from stallbook.llm.corpus import read_table
from stallbook.sources.scratch import pinned
from stallbook.sql import load_job_statement
from tests.llm.texts import generate_text, run_duckdb_query
from tests.support import SMALL_DATA_DIR, TINY_DATA_DIR

TABLES = ("documents", "labels", "benchmark", "embeddings")
JOBS = [
    jobs.token_counts,
    jobs.bpe_round_trip,
    jobs.repeated_passages,
    jobs.benchmark_leaks,
    jobs.toxicity_scores,
    jobs.personal_data_spans,
    jobs.near_duplicates,
    jobs.nearest_embeddings,
    jobs.line_dedup,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", [jobs.nearest_embeddings, jobs.line_dedup])
def test_job_matches_reference_sql(spark, job):
    expected = run_duckdb_query(load_job_statement(job), SMALL_DATA_DIR, TABLES)
    assert expected and Counter(
        map(tuple, job(spark, SMALL_DATA_DIR).collect())
    ) == Counter(expected)


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    for name in TABLES:
        schema = pq.read_schema(f"{TINY_DATA_DIR}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_item = generate_text(1, 30)
    # "Grobble" is a made-up insult.
    texts = {
        n: generate_text(100 + n, 12) + (" grobble." if n % 2 else ".") + "\nMenu"
        for n in range(60)
    }
    texts |= {
        60: f"{generate_text(2, 80)} grobble",
        61: generate_text(2, 80),
        62: generate_text(2, 81),
    }
    texts |= {
        63: f"{generate_text(3, 20)} {benchmark_item}",
        64: None,
        65: "menu",
        66: generate_text(4, 30_000),
    }
    rows = [*texts.items(), (0, texts[0]), (None, "no id")]
    tables = {
        "documents": [
            {"doc_id": n, "text": t, "n_chars": 0, "n_lines": "mine"} for n, t in rows
        ],
        "labels": [{"doc_id": n, "toxic": n % 2} for n in range(60)],
        "benchmark": [{"item_id": 1, "text": benchmark_item}],
    }
    for name, records in tables.items():
        pq.write_table(pa.Table.from_pylist(records), tmp_path / f"{name}.parquet")

    docs, ids_per_stage = read_table(spark, str(tmp_path), "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = pinned(stage(spark, docs, str(tmp_path)))
        assert docs.columns == list(tables["documents"][0])
        ids_per_stage.append(Counter(row.doc_id for row in docs.collect()))
    final_ids = Counter([*range(0, 60, 2), 61, 64, 66, None])
    non_toxic_ids = final_ids + Counter([0, 62, 63, 65])
    assert ids_per_stage == [
        non_toxic_ids,
        non_toxic_ids,
        final_ids + Counter([63]),
        final_ids,
    ]
    first_line = texts[0].partition("\n")[0]
    assert docs.filter("doc_id = 0").first() == (0, first_line, len(first_line), "mine")

    tokens = corpus_pipeline.run(spark, str(tmp_path)).select(
        "doc_id", "decoded_sha256"
    )
    assert dict(tokens.collect()) == dict(
        docs.selectExpr("doc_id", "sha2(text, 256)").collect()
    )
