"""Test pipeline stages on crafted documents. The low-quality text and credential are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from eventknit import storage
from eventknit.sources.tables import table_path
from tests.llm.support import documents
from tests.support.tables import collect_dicts


def read(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(table_path(data_dir, name))


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    labelled = (
        read(sample_dir, "documents")
        .join(read(sample_dir, "labels"), "doc_id")
        .to_pylist()
    )
    texts = sorted(
        {row["text"] for row in labelled if row["quality"] and len(row["text"]) > 3_000}
    )
    # Reverse the word order to break up shared passages while preserving the style.
    a, b, c, d = (
        " ".join(w for w in text.split()[::-1] if w.strip(".,").isalpha())
        for text in texts[::12][:4]
    )
    item = read(sample_dir, "benchmark")["text"][0].as_py()
    rows = [
        (1, a),
        (1, a),
        (2, f"{a} too"),
        (3, b.replace(" ", "%%% ")),
        (4, f"{c[:900]} {item}"),
    ]
    docs = documents(spark, [*rows, (5, f"{b} password=madeup123"), (None, d)])

    ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, sample_dir)
        assert result.dtypes == docs.dtypes
        docs = storage.materialize(result)
        ids_per_stage.append(sorted(row["doc_id"] or 0 for row in collect_dicts(docs)))
    assert ids_per_stage == [[0, 1, 1, 2, 4, 5], [0, 1, 4, 5], [0, 1, 5], [0, 1, 5]]
    blocks = collect_dicts(corpus_pipeline.mix(spark, docs, sample_dir))
    tokens = [token for block in blocks for token in block["text"].split()]
    assert sorted(tokens) == sorted(f"{a} {b} <SECRET> {d}".split())


def test_empty_tables_produce_no_blocks(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(read(sample_dir, name)[:0], table_path(str(tmp_path), name))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
