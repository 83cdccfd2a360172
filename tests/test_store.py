"""Tests for the store, ledger persistence and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from snapledger.operators.joins import local_frame
from snapledger.plans import dashboard, legacy, upkeep
from snapledger.session import get_checkpoint_dir
from snapledger.sources import schemas
from snapledger.sources.ledger import (
    ORIGIN_BATCH,
    Ledger,
    to_ledger_entries,
    read_ledger_export,
    write_ledger_export,
)
from snapledger.sources.store import Dataset, Store
from snapledger.sources.tables import Tables
from tests.builders import (
    archive,
    batch_row,
    day,
    entry,
    file_name,
    with_row_positions,
    collect_sorted_rows,
)

NUMBERS = Dataset(
    "numbers", schemas.build_schema(part=schemas.INT, value=schemas.INT), ("part",)
)


def get_file_mtimes(store: Store) -> dict[Path, int]:
    root = Path(store.folder.uri.removeprefix("file:"))
    return {path: path.stat().st_mtime_ns for path in root.rglob("*") if path.is_file()}


@pytest.fixture
def numbers(spark):
    return lambda *rows: local_frame(spark, rows, NUMBERS.schema)


@pytest.fixture
def batch(spark):
    def make_batch(*rows: dict):
        values = [
            [row.get(name) for name in schemas.LEDGER_BATCHES.names] for row in rows
        ]
        return to_ledger_entries(
            local_frame(spark, values, schemas.LEDGER_BATCHES), ORIGIN_BATCH
        )

    return make_batch


def test_replace_partitions_clears_empty_partitions_without_deleting_files(
    store, numbers
):
    store.replace(NUMBERS, numbers((1, 10), (2, 20), (None, 30), (4, 40)))
    original_df = store.read(NUMBERS)
    original_mtimes = get_file_mtimes(store)
    store.replace_partitions(NUMBERS, numbers((1, 11)), [1, 2, None])
    assert collect_sorted_rows(store.read(NUMBERS)) == [(1, 11), (4, 40)]
    assert original_df.count() == 4
    assert original_mtimes.items() <= get_file_mtimes(store).items()
    assert len(store.unused_folders()) == 3
    assert set(store.unused_folders()).isdisjoint(store.locations()["numbers"])


def test_transaction_is_isolated_and_rolls_back_on_failure(spark, store, numbers):
    reader = Store(spark, store.folder.uri)
    store.replace(NUMBERS, numbers((1, 10)))
    with pytest.raises(ZeroDivisionError), store.transaction():
        store.append(NUMBERS, numbers((2, 20)))
        store.record_progress("job", 5)
        assert (store.read(NUMBERS).count(), reader.read(NUMBERS).count()) == (2, 1)
        raise ZeroDivisionError
    assert (collect_sorted_rows(store.read(NUMBERS)), store.progress("job")) == (
        [(1, 10)],
        -1,
    )


def test_second_concurrent_commit_fails(spark, store, numbers):
    with pytest.raises(FileExistsError), store.transaction():
        store.append(NUMBERS, numbers((1, 10)))
        Store(spark, store.folder.uri).append(NUMBERS, numbers((2, 20)))
    assert collect_sorted_rows(store.read(NUMBERS)) == [(2, 20)]


def test_append_with_new_columns_evolves_schema(store, numbers):
    store.append(NUMBERS, numbers((1, 10)))
    store.append(NUMBERS, numbers((2, 20)).withColumn("note", F.lit("new")))
    store.append(NUMBERS, numbers((3, 30)))
    assert collect_sorted_rows(store.read(NUMBERS)) == [
        (1, 10, None),
        (2, 20, "new"),
        (3, 30, None),
    ]


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(store, batch):
    ledger = Ledger(store)
    ledger.upsert(
        batch(
            batch_row(1, 1, 7, "1/1/25", division="a"),
            batch_row(1, 2, 7, "2/1/25", division="b"),
        )
    )
    unaffected_files = ledger.read([day(2)]).inputFiles()
    correction_df = batch(
        batch_row(2, 1, "7.0", "2025-01-01"),
        batch_row(2, 2, "s/c", "1/1/25", division="c"),
    )
    for entries_df in (correction_df, correction_df, batch()):
        ledger.upsert(entries_df)
        assert collect_sorted_rows(ledger.read(), "program_id", "division") == [
            (None, "c"),
            (7, None),
            (7, "b"),
        ]
    assert ledger.read([day(2)]).inputFiles() == unaffected_files


def test_task_failure_during_upsert_leaves_ledger_readable(store, batch):
    ledger = Ledger(store)
    ledger.upsert(batch(batch_row(1, 1, 7, "1/1/25", division="a")))
    error_col = F.raise_error("lost").cast("string")
    failing_df = (
        batch(batch_row(2, 1, 7, "1/1/25"))
        .repartition(2)
        .withColumn("division", error_col)
    )
    with pytest.raises(PySparkException):
        ledger.upsert(failing_df)
    assert collect_sorted_rows(ledger.read(), "division") == [("a",)]


def test_ledger_export_round_trips_text_and_overwrites_previous_export(
    make_tables, store
):
    # Synthetic names covering CSV writer edge cases.
    names = [
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "\n",
        "a\r\nb",
        "\r",
        " x ",
        "#x",
        "\t",
        "\0",
        "\N{BOM}x",
        "🎓",
        "null",
    ]
    names.append("x" * 50_000)
    entries_df = make_tables(
        ledger_added=with_row_positions(
            [entry(1, "1/1/25", program_name=name) for name in names]
        )
    ).ledgers()
    for _ in range(2):
        write_ledger_export(entries_df, store)
    assert collect_sorted_rows(read_ledger_export(store), "program_name") == sorted(
        zip(names)
    )


def test_missing_ledger_is_empty_unless_required(spark, make_tables, tmp_path):
    missing_tables = Tables(spark, str(tmp_path))
    assert missing_tables.ledgers().dtypes == make_tables().ledgers().dtypes
    assert missing_tables.ledgers().isEmpty()
    with pytest.raises(FileNotFoundError, match="ledger_added"):
        missing_tables.ledgers(required=True)


def test_reclassification_and_migration_are_idempotent(make_tables, store):
    tables = make_tables(
        ledger_added=with_row_positions(
            [entry(1, "1/1/25", field_detailed="f", division="Vieja")] * 2
        ),
        legacy_ledger=with_row_positions(
            [
                entry(2, "1/1/25", credits="40", credits_new="44", credits_prev="40"),
                entry("s/c", "1/1/25"),
            ],
            change_type="modified",
        ),
        field_divisions=with_row_positions(
            [{"field_detailed": "f", "division": "Nueva"}]
        ),
    )
    ledger = Ledger(store)
    assert upkeep.reclassify(tables.ledgers(), tables.lookup(), ledger).count() == 2
    assert upkeep.reclassify(ledger.read(), tables.lookup(), ledger).isEmpty()
    for action in ("inserted", "present"):
        plan_df = legacy.migrate_legacy_ledger(tables.legacy_ledger(), ledger)
        assert collect_sorted_rows(plan_df, "row_pos", "action") == [
            (10, action),
            (20, "invalid"),
        ]
        assert collect_sorted_rows(ledger.read(), "program_id", "credits") == [
            (1, None),
            (1, None),
            (2, "44"),
        ]
    assert collect_sorted_rows(
        store.read(legacy.INVALID_LEGACY_ROWS), "program_code"
    ) == [("s/c",)]


def test_publish_dashboard_fully_replaces_previous_publication(make_tables, store):
    modified_rows = with_row_positions(
        [entry(1, "1/1/25", credits="2", credits_prev="1")]
    )
    tables = make_tables(
        ledger_added=with_row_positions([entry(2, "1/1/25")]),
        ledger_modified=modified_rows,
    )
    dashboard.publish_dashboard(tables.archive(), tables.ledgers(), store, day(1))
    dashboard.publish_dashboard(
        tables.archive(),
        tables.ledgers().filter("change_type = 'added'"),
        store,
        day(2),
    )
    counts = {
        (page, name): n
        for page, name, n in dashboard.count_published_rows(store).collect()
    }
    assert (
        counts["added", "records"],
        counts["modified", "records"],
        counts["modified", "pairs"],
    ) == (1, 0, 0)
    assert collect_sorted_rows(store.read(dashboard.PUBLICATION)) == [(day(2),)]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    unconfigured_spark = SimpleNamespace(
        conf=SimpleNamespace(get=lambda *_: None),
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(unconfigured_spark)
