"""Tests that operators that number rows or write files return the same result after task failure or executor loss."""

import os
from random import Random

import pytest
from pyspark import TaskContext

from carewalk.llm import queries
from carewalk.llm.bpe import ByteBpe
from carewalk.llm.near_duplicates import near_duplicate_groups
from carewalk.llm.packing import pack_documents
from carewalk.llm.warc import list_archives, read_records, write_archives
from tests.llm.support import make_documents, random_text
from tests.support import assert_rows_equal, data_dir

TEXTS = [random_text(Random(i % 40), 60) + " end" * (i // 40) for i in range(120)]


def with_worker_failure(df):
    """Pass rows through unchanged, then crash the Python worker on every first attempt of partition 0."""

    def yield_then_crash(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == TaskContext.get().partitionId() == 0:
            os._exit(1)

    return df.mapInArrow(yield_then_crash, df.schema)


def simulate_executor_loss(spark):
    """Invalidate all shuffle outputs and cached blocks, as Spark does when their executors are lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "report",
    [
        queries.archive_round_trip,
        queries.document_duplicates,
        queries.embedding_duplicates,
        queries.packed_pieces,
        queries.similar_document_search,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, many_tasks, report):
    result = report(spark, data_dir("sf0.001"))
    expected = result.collect()
    simulate_executor_loss(spark)
    assert_rows_equal(result, expected)


def test_packing_recovers_from_worker_failure(spark, many_tasks):
    class CrashingTokenizer(ByteBpe):
        def encode(self, texts):
            if (
                TaskContext.get().attemptNumber() == 0
                and TaskContext.get().partitionId() == 1
            ):
                os._exit(1)
            return super().encode(texts)

    documents = make_documents(spark, TEXTS)
    assert_rows_equal(
        pack_documents(documents, CrashingTokenizer(), 1, 64),
        pack_documents(documents, ByteBpe(), 1, 64),
    )


def test_near_duplicate_grouping_recovers_from_worker_failure(spark):
    groups = near_duplicate_groups(with_worker_failure(make_documents(spark, TEXTS)))
    assert_rows_equal(
        groups.select("doc_id", "component_id"),
        [(doc_id, doc_id % 40) for doc_id in range(120)],
    )


def test_archive_write_recovers_from_worker_failure(spark, settings, output):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    pages = make_documents(spark, TEXTS).selectExpr(
        "doc_id AS page_id", "'' AS url", "repeat(text, 100) AS html"
    )
    write_archives(with_worker_failure(pages), output)
    records = read_records(list_archives(spark, output)).filter(
        "record_type = 'metadata' OR error IS NOT NULL"
    )
    assert_rows_equal(
        records.selectExpr("int(fields['page-id'])"),
        [(page_id,) for page_id in range(120)],
    )
