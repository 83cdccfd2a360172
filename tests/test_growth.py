"""Test scalability with duplicate keys, large institutions and long commit histories."""

import json
import random
from fractions import Fraction
from pathlib import Path

from pyspark.sql import functions as F

from snapledger.model import ATTRIBUTE_COLUMNS, TRACKED_COLUMNS
from snapledger.operators.alignment import both_sides, find_candidate_keys
from snapledger.operators.joins import local_frame
from snapledger.operators.similarity import band_collisions
from snapledger.operators.version_diff import VersionDiff
from snapledger.sources import schemas
from snapledger.sources.files import Folder
from snapledger.sources.store import Store
from snapledger.sources.tables import Tables
from snapledger.streaming import changes
from snapledger.streaming.inbox import Inbox, process_available
from tests.builders import batch_row, collect_sorted_rows


def test_duplicate_key_cross_product_is_distributed_across_tasks(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    schema = "row_pos bigint, code bigint, credits int"
    snapshot_dfs = [
        local_frame(spark, [(position, 7, credits) for position in range(300)], schema)
        for credits in (44, 40)
    ]
    diff = VersionDiff(
        both_sides(*snapshot_dfs, ["code"], ["credits"]), "code", "credits", ()
    )
    partition_counts = diff.rows().groupBy(F.spark_partition_id()).count().collect()
    sizes = [size for _, size in partition_counts]
    assert sum(sizes) == 300**3 > 4 * max(sizes)


def test_snapshot_hash_comparison_avoids_sort_and_prunes_untracked_columns(
    spark, table_folder, capsys
):
    archive = Tables(spark, table_folder("sf0.001")).archive()
    combined_df = both_sides(
        *archive.sides(archive.latest_pair()), ["program_id"], ATTRIBUTE_COLUMNS
    )
    find_candidate_keys(
        combined_df, F.col("is_current"), ["program_id"], TRACKED_COLUMNS
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert "Sort" not in plan
    assert not [
        name
        for name in ATTRIBUTE_COLUMNS
        if name not in TRACKED_COLUMNS and f"{name}#" in plan
    ]


def test_band_collisions_scale_linearly_with_block_size(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("aeioulmnrstcdp", k=8)) for _ in range(2000)]

    def count_collisions(n_names: int) -> int:
        names = [
            f"maestría en {' '.join(rng.sample(words, 4))}" for _ in range(n_names)
        ]
        rows = [
            (2 * n + side, bool(side), name + " ii" * side, 1)
            for n, name in enumerate(names)
            for side in (0, 1)
        ]
        names_df = local_frame(
            spark, rows, "id int, is_left boolean, text string, block int"
        )
        return band_collisions(names_df, Fraction(4, 5), 1e-4).count()

    assert count_collisions(2000) < 2.2 * count_collisions(1000)


def test_store_existence_checks_do_not_grow_with_commit_count(
    spark, tmp_path, monkeypatch
):
    def count_exists_calls(n_commits: int) -> int:
        manifest_dir = Path(tmp_path, str(n_commits), "_manifests")
        manifest_dir.mkdir(parents=True)
        for version in range(1, n_commits + 1):
            manifest = {"number": version, "datasets": {}, "progress": {"job": version}}
            (manifest_dir / f"{version:010}.json").write_text(json.dumps(manifest))
        store = Store(spark, str(manifest_dir.parent))
        assert store.progress("job") == n_commits
        exists_calls.clear()
        store.record_progress("job", 0)
        assert store.progress("job") == 0
        return len(exists_calls)

    exists_calls, original_exists = [], Folder.exists
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda folder, name: exists_calls.append(name) or original_exists(folder, name),
    )
    monkeypatch.delattr(Folder, "names")
    assert count_exists_calls(10) == count_exists_calls(10_000)


def test_compaction_bounds_number_of_status_batches(
    spark, make_tables, store, tmp_path
):
    inbox = Inbox(spark, str(tmp_path / "inbox"), schemas.LEDGER_BATCHES)
    for batch_id, code in enumerate([1, 2, 1], 1):
        inbox.deliver(
            make_tables(
                ledger_batches=[batch_row(batch_id, 1, code, f"{batch_id}/1/25")]
            ).batches()
        )
        process_available(
            changes.track_program_status(inbox.watch(), store, fold_every=2)
        )
    assert len(store.locations()[changes.STATUS_UPDATES.name]) == 2
    assert collect_sorted_rows(
        changes.get_program_statuses(store), "program_id", "n_changes"
    ) == [(1, 2), (2, 1)]
