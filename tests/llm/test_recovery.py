"""Test that operators that shuffle return the same rows when shuffle files are lost mid-run.

The test repeatedly reports the only executor as lost. The scheduler then unregisters all shuffle output, running tasks
hit fetch failures, and stages are recomputed. Other tests cannot reuse that session, so it runs in its own process.
"""

from __future__ import annotations

import multiprocessing
import threading
from collections import Counter
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from carestrata import build_session
from carestrata.llm import merkle, queries
from carestrata.llm.documents import read_table
from carestrata.session import run_concurrently
from tests.conftest import JVM_OPTIONS


def verified_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    docs_df = read_table(spark, corpus_dir, "documents")
    return merkle.build_manifest(docs_df).verify(docs_df)


SHUFFLE_QUERIES = [
    verified_documents,
    queries.fingerprint_duplicates,
    queries.exact_duplicates,
    queries.document_languages,
    queries.benchmark_contamination,
    queries.document_shards,
    queries.near_duplicates,
    queries.quality_scores,
    queries.repeated_lines,
    queries.tokenizer_alignment,
]


def lose_shuffles(spark: SparkSession, done: threading.Event) -> None:
    """Simulate executor loss until `done` is set, at most once per job so jobs finish even on slow machines."""
    sc, disrupted_job_ids = spark.sparkContext, set()
    scala_none = spark._jvm.scala.Option.empty()
    reason = spark._jvm.org.apache.spark.scheduler.ExecutorProcessLost(
        "lost for the test", scala_none, False
    )
    while not done.wait(0.5):
        active_job_ids = set(sc.statusTracker().getActiveJobsIds())
        if active_job_ids and not active_job_ids & disrupted_job_ids:
            sc._jsc.sc().dagScheduler().executorLost(
                sc.getConf().get("spark.executor.id"), reason
            )
            disrupted_job_ids = active_job_ids


def calm_and_disturbed_results(
    corpus_dir: str, folder: Path
) -> tuple[list[Counter], list[Counter]]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.checkpoint.dir": str(folder / "checkpoints"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("carestrata-recovery", "local[8,4]", settings) as spark:
        spark.sparkContext.setLogLevel("OFF")

        def collect_rows(query) -> Counter:
            return Counter(map(tuple, query(spark, corpus_dir).collect()))

        jobs = [partial(collect_rows, query) for query in SHUFFLE_QUERIES]
        done = threading.Event()
        baseline = run_concurrently(spark, jobs)
        with ThreadPoolExecutor(1) as pool:
            fault_injector = pool.submit(lose_shuffles, spark, done)
            try:
                return baseline, run_concurrently(spark, jobs)
            finally:
                done.set()
                fault_injector.result()


def test_shuffle_file_loss_does_not_change_results(corpus_dir, corpus, tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        baseline, recovered = pool.submit(
            calm_and_disturbed_results, corpus_dir, tmp_path
        ).result()
    for query, expected, actual in zip(
        SHUFFLE_QUERIES, baseline, recovered, strict=True
    ):
        assert actual == expected and actual.total() == len(corpus), query.__name__
    (event_log,) = tmp_path.glob("local-*")
    assert (
        event_log.read_text().count('"Reason":"FetchFailed"') > 0
    ), "Some loss must have hit a running task."
