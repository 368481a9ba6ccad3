"""End-to-end tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgercast.llm.corpus import stored
from tests.llm.samples import EDGE_CASE_ROWS, perturb_text, generate_text

DOC_SCHEMA = "doc_id bigint, text string, source string"
# Placeholder words for toxic content, and a synthetic benchmark item.
INSULT = "grumpf snarg blech"
ITEM = generate_text(30, "item")


@pytest.fixture
def side_tables(tmp_path):
    labels = pa.table(
        {"doc_id": range(200), "toxic": [int(n % 10 == 0) for n in range(200)]}
    )
    pq.write_table(labels, tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [0, 1], "text": [ITEM, None]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def run_pipeline_stages(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        columns = docs.columns
        docs = stored(stage(spark, docs, data_dir), name)
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")
        results[name] = docs.collect()
    return results


def test_each_stage_outputs_expected_documents(spark, rows_of, side_tables):
    texts = {n: f"{generate_text(100, n)} {INSULT * (n % 10 == 0)}" for n in range(300)}
    texts |= {
        301: texts[1],
        302: perturb_text(texts[2], 100, 0),
        303: f"{generate_text(80, 303)} {ITEM}",
    }
    rows = [(n, text, "ab"[n % 2]) for n, text in texts.items()] + [
        (*row, None) for row in EDGE_CASE_ROWS[:-1]
    ]
    results = run_pipeline_stages(spark, rows_of(DOC_SCHEMA, rows), side_tables)
    ids_by_stage = {
        name: Counter(row.doc_id for row in output_rows)
        for name, output_rows in results.items()
    }

    assert Counter(row[0] for row in rows) - ids_by_stage["toxicity"] == Counter(
        range(0, 300, 10)
    )
    assert ids_by_stage["toxicity"] - ids_by_stage["near_duplicates"] == Counter(
        [301, 302, 1001, 1002, 1003, 1004, None]
    )
    assert ids_by_stage["near_duplicates"] - ids_by_stage["decontamination"] == Counter(
        [303]
    )
    assert (
        set(results["mixing"]) <= set(results["decontamination"])
        and max(ids_by_stage["mixing"].values()) == 3
    )
    word_counts = Counter(
        row.source for row in results["mixing"] for _ in row.text.split()
    )
    assert word_counts["a"] / word_counts["b"] == pytest.approx(5 / 2, rel=0.05)
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_duplicate_rows_map_column_and_long_text(
    spark, rows_of, side_tables, stage
):
    docs = rows_of(
        f"{DOC_SCHEMA}, tags map<string, int>",
        [(*row, "a", {"seen": 1}) for row in EDGE_CASE_ROWS],
    )
    output_rows = stage(spark, docs, side_tables).collect()
    assert {EDGE_CASE_ROWS[-1], (1003, "one"), (1004, "under one id")} <= {
        (row.doc_id, row.text) for row in output_rows
    }
    assert all(row.tags == {"seen": 1} for row in output_rows)


def test_empty_input(spark, rows_of, side_tables):
    assert not any(
        run_pipeline_stages(spark, rows_of(DOC_SCHEMA, []), side_tables).values()
    )


def test_sample_data_yields_eight_deduplicated_decontaminated_shards(
    spark, data_dir, sample, sample_texts
):
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert {row.shard for row in rows} == set(range(8)) and len(
        {(row.shard, row.slot) for row in rows}
    ) == len(rows)
    assert all(row.text == sample_texts[row.doc_id] for row in rows)
    assert len({row.text for row in rows}) == len({row.doc_id for row in rows})
    assert not any(
        item["text"] in row.text for item in sample("benchmark") for row in rows
    )
