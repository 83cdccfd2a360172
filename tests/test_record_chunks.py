"""Test chunked listings by reading the pointer file, index and chunk files as a browser would."""

import json
from pathlib import Path

import pytest

from snapledger.cli import main
from snapledger.plans.record_chunks import publish_chunks
from tests.builders import day, entry, with_row_positions, write_tables


def read_listing_chunks(store_dir: Path, page: str) -> list[tuple[dict, list[dict]]]:
    """Return an (index row, records) pair for each chunk of a listing, in chunk order."""

    def read_json_lines(path: Path) -> list[dict]:
        return list(map(json.loads, path.read_text().splitlines()))

    version_dir = store_dir / (store_dir / "listings.latest").read_text()
    index = [
        row
        for path in version_dir.glob(f"chunk_index/page={page}/*.json")
        for row in read_json_lines(path)
    ]
    return [
        (row, read_json_lines(version_dir / row.pop("file")))
        for row in sorted(index, key=lambda row: row["chunk"])
    ]


def test_index_records_positions_and_date_range_per_chunk(spark, tmp_path):
    dates = ["1/1/25", "nunca", "2025-01-09", "5/1/2025", None]
    data_dir = write_tables(
        tmp_path,
        ledger_added=with_row_positions(
            [entry(f"{n}.0", date) for n, date in enumerate(dates)]
        ),
    )
    assert (
        main(
            [
                "export-listings",
                "--data",
                data_dir,
                "--store",
                f"{tmp_path}/store",
                "--chunk-size",
                "2",
            ]
        )
        == 0
    )
    index, chunks = zip(*read_listing_chunks(tmp_path / "store", "added"), strict=True)
    assert [tuple(row.values()) for row in index] == [
        (1, 1, 2, "2025-01-09", "2025-01-05", 0),
        (2, 3, 2, "2025-01-01", "2025-01-01", 1),
        (3, 5, 1, 1),
    ]
    assert [[record["program_code"] for record in chunk] for chunk in chunks] == [
        ["2", "3"],
        ["0", "1"],
        ["4"],
    ]
    assert read_listing_chunks(tmp_path / "store", "removed") == []


def test_chunks_cover_full_listing_in_order_with_skewed_run_dates(
    make_tables, store, tmp_path
):
    days = [5 if code % 2 else code % 9 + 1 for code in range(3000)]
    tables = make_tables(
        ledger_removed=with_row_positions(
            [entry(code, str(day(day_number))) for code, day_number in enumerate(days)]
        )
    )
    for chunk_size in (100, 700):
        publish_chunks(tables.ledgers().repartition(5), store, chunk_size)
    chunks = [chunk for _, chunk in read_listing_chunks(tmp_path / "store", "removed")]
    assert list(map(len, chunks)) == [700, 700, 700, 700, 200]
    actual = [
        (record["position"], int(record["program_code"]))
        for chunk in chunks
        for record in chunk
    ]
    assert actual == list(
        enumerate(sorted(range(3000), key=lambda code: -days[code]), 1)
    )
    with pytest.raises(ValueError, match="at least one"):
        publish_chunks(tables.ledgers(), store, 0)
