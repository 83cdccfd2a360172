"""Test that operators return the same rows when shuffle output is lost mid-stage, as happens on executor failure."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from snapledger.llm.decontamination import flag_contaminated
from snapledger.llm.documents import read_table
from snapledger.llm.fill_in_middle import FimConfig, apply_fim, invert_fim
from snapledger.llm.jaccard_join import jaccard_components
from snapledger.llm.line_dedup import remove_repeated_lines
from snapledger.llm.mixing import Mix, MixingConfig
from snapledger.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import collect_by_doc_id, generate_near_duplicates

OPERATORS = {
    "substring_dedup": lambda docs: remove_repeated_passages(docs, piece_bytes=2000),
    "jaccard_join": lambda docs: jaccard_components(docs, piece_bytes=2000),
    "line_dedup": remove_repeated_lines,
    "decontamination": lambda docs: flag_contaminated(
        docs, docs.filter("doc_id % 10 = 0").selectExpr("doc_id AS item_id", "text")
    ),
    "source_mix": lambda docs: Mix(
        docs, MixingConfig(weights=(3, 1), volume=0.7)
    ).shares(),
    "fill_in_middle": lambda docs: invert_fim(
        apply_fim(docs, FimConfig(units_per_piece=2)), FimConfig()
    ),
}


@contextmanager
def losing_shuffle_output(spark: SparkSession, n_losses: int = 3) -> Iterator[set[int]]:
    """Unregister all shuffle output while stages are partially complete. Yield the set of retried stage IDs."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    retried_stages = set()
    map_output_tracker = sc._jsc.env().mapOutputTracker()
    status_tracker = sc.statusTracker()

    def inject_failures() -> None:
        targeted_stages = set()
        while not stop_event.wait(0.005):
            for stage in filter(
                None,
                map(status_tracker.getStageInfo, status_tracker.getActiveStageIds()),
            ):
                is_partly_done = (
                    0 < stage.numCompletedTasks < stage.numTasks - stage.numActiveTasks
                )
                if stage.currentAttemptId:
                    retried_stages.add(stage.stageId)
                elif (
                    is_partly_done
                    and stage.stageId not in targeted_stages
                    and len(targeted_stages & retried_stages) < n_losses
                ):
                    targeted_stages.add(stage.stageId)
                    map_output_tracker.removeOutputsOnExecutor(
                        sc._jsc.env().executorId()
                    )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield retried_stages
        finally:
            stop_event.set()
            future.result()


@pytest.fixture(scope="module")
def docs(spark, write_corpus):
    rows = [
        (n, text, "en", f"site{n % 5}", len(text))
        for n, text in enumerate(generate_near_duplicates(7, 200))
    ]
    return read_table(spark, write_corpus(documents=rows), "documents").select(
        "doc_id", "text", "source"
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, configure, docs, name):
    expected = collect_by_doc_id(OPERATORS[name](docs))
    configure(
        {
            "spark.sql.shuffle.partitions": str(
                5 * spark.sparkContext.defaultParallelism
            ),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    # Try several times: on a fast machine, every stage may finish between status polls.
    for _ in range(5):
        with losing_shuffle_output(spark) as retried_stages:
            assert collect_by_doc_id(OPERATORS[name](docs)) == expected
        if retried_stages:
            return
    pytest.skip("No stage lasted long enough to be interrupted.")
