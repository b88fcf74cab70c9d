"""The corpus pipeline from odd rows to packed sequences."""

from __future__ import annotations

import corpus_pipeline
from carestar.llm import decontaminate
from carestar.llm.common import table
from tests.conftest import data_dir


def test_every_stage_takes_effect(spark):
    source = data_dir("odd")
    docs = first = table(spark, source, "documents")
    left = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, source).checkpoint()
        assert docs.schema.simpleString() == first.select(*docs.columns).schema.simpleString()
        assert sorted(docs.columns) == sorted(first.columns)
        left.append(docs.count())
    assert left[0] > left[1] == left[2] > left[3] > left[4] > 0
    assert decontaminate.contamination_report(docs, table(spark, source, "benchmark")).where("contaminated").count() == 0
    packed = corpus_pipeline.run(spark, source)
    assert packed.select("doc_id").distinct().count() == left[4]


def test_an_empty_table_runs_through(spark):
    source = data_dir("odd")
    docs = table(spark, source, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, source)
    assert docs.count() == 0
