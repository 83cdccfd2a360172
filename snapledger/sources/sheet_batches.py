"""Stream workbook sheets into Arrow record batches. This code runs on the executors.

Each workbook yields its rows in size-bounded batches, followed by one *status record* with a null ``row_pos``. Only
the status record shows whether the whole sheet was read successfully, and so whether the preceding rows are valid.
"""

from collections import deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import chain, islice

import pyarrow as pa

from snapledger.sources import xlsx

UNREADABLE = "unreadable"
NO_SHEET = "no_sheet"

_TEXTS = pa.list_(pa.string())
RECORD = pa.schema(
    {
        "row_pos": pa.int64(),
        "cells": _TEXTS,
        "header": _TEXTS,
        "fault": pa.string(),
        "detail": pa.string(),
        "last_row": pa.int64(),
        "n_rows": pa.int64(),
    }
)
SHEET_EXTENT = pa.schema(
    {
        "sheet_pos": pa.int32(),
        "sheet": pa.string(),
        "header": _TEXTS,
        "fault": pa.string(),
        "detail": pa.string(),
        "n_rows": pa.int64(),
        "n_columns": pa.int32(),
        "n_cells": pa.int64(),
    }
)

_BATCH_BYTES = 4 << 20
# Approximate memory overhead per cell, excluding its characters.
_CELL_BYTES = 64
_DETAIL_LENGTH = 200


@dataclass
class _SheetReadStatus:
    header: list[str | None] = field(default_factory=list)
    fault: str | None = None
    detail: str | None = None
    last_row: int = 1
    n_rows: int = 0

    @contextmanager
    def noting_damage(self) -> Iterator[None]:
        """Catch workbook read errors raised in the block and record them on this status."""
        try:
            yield
        except xlsx.SheetNotFoundError:
            self.fault = NO_SHEET
        except MemoryError:
            raise
        except Exception as error:
            # A corrupt file can raise errors from any of the zip, deflate, XML and number parsers.
            location = f"after row {self.last_row}: " if self.last_row > 1 else ""
            self.fault, self.detail = (
                UNREADABLE,
                f"{location}{error!r}"[:_DETAIL_LENGTH],
            )


@dataclass(frozen=True)
class SheetDecoder:
    """Decodes the named sheet (or the first) of each workbook, passing through all columns except ``file_bytes``."""

    sheet: str | None
    header_names: Mapping[str, str] = field(default_factory=dict)
    columns: Sequence[str] | None = None
    """If set, ``cells`` contains only the values of these columns. Otherwise each row also includes the ``header``."""
    footer_rows: int = 0
    """Number of trailing row positions to skip, counting back from the last non-empty row."""
    verdicts_only: bool = False
    tagged: bool = False
    """Whether each value in ``cells`` is prefixed with its type and a colon. Headers are never prefixed."""

    def decode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the decoded record batches of each workbook in order."""
        for batch in batches:
            metadata = batch.drop_columns("file_bytes")
            for index, content in enumerate(batch["file_bytes"]):
                for count, values in self._records(content.as_py() or b""):
                    record_arrays = [
                        values.get(column.name, pa.nulls(count, column.type))
                        for column in RECORD
                    ]
                    repeated_metadata = metadata.take(pa.repeat(index, count))
                    yield pa.record_batch(
                        repeated_metadata.columns + record_arrays,
                        metadata.column_names + RECORD.names,
                    )

    def _records(self, content: bytes) -> Iterator[tuple[int, dict[str, pa.Array]]]:
        status = _SheetReadStatus()
        rows = self._without_footer(self._body(content, status))
        if self.verdicts_only:
            status.n_rows = sum(1 for _ in rows)
        for row_numbers, cells in self._batched(rows, status):
            status.n_rows += len(row_numbers)
            header = pa.scalar(status.header if self.columns is None else None, _TEXTS)
            yield len(row_numbers), {
                "row_pos": pa.array(row_numbers, pa.int64()),
                "cells": pa.array(cells, _TEXTS),
                "header": pa.repeat(header, len(row_numbers)),
            }
        if status.fault:
            status.header, status.last_row = [], 1
        yield 1, {
            name: pa.array([value], RECORD.field(name).type)
            for name, value in vars(status).items()
        }

    def _body(
        self, content: bytes, status: _SheetReadStatus
    ) -> Iterator[xlsx.SheetRow]:
        """Yield data rows until the sheet ends or a read fails. Record the header, last row and any error in ``status``."""
        with status.noting_damage():
            for row_number, cells in xlsx.read_sheet(content, self.sheet, self.tagged):
                status.last_row = row_number
                if row_number == 1:
                    raw_headers = map(xlsx.untagged, cells) if self.tagged else cells
                    status.header = [
                        self.header_names.get(text, text) for text in raw_headers
                    ]
                else:
                    yield row_number, cells

    def _without_footer(self, rows: Iterator[xlsx.SheetRow]) -> Iterator[xlsx.SheetRow]:
        """Skip the footer by buffering each row until a row at least ``footer_rows`` below it has been read."""
        buffer: deque[xlsx.SheetRow] = deque()
        for row in rows:
            buffer.append(row)
            while buffer and buffer[0][0] + self.footer_rows <= row[0]:
                yield buffer.popleft()

    def _batched(
        self, rows: Iterator[xlsx.SheetRow], status: _SheetReadStatus
    ) -> Iterator[tuple[list[int], list[list]]]:
        # The header is only available once the first data row has been read.
        peeked_rows = list(islice(rows, 1))
        header = status.header
        column_indices = [
            header.index(name) if name in header else -1 for name in self.columns or ()
        ]
        header_bytes = _size(header if self.columns is None else [])
        row_numbers, batch, n_bytes = [], [], 0
        for row_number, cells in chain(peeked_rows, rows):
            if self.columns is not None:
                cells = [
                    cells[index] if 0 <= index < len(cells) else None
                    for index in column_indices
                ]
            row_numbers.append(row_number)
            batch.append(cells)
            n_bytes += _size(cells) + header_bytes
            if n_bytes >= _BATCH_BYTES:
                yield row_numbers, batch
                row_numbers, batch, n_bytes = [], [], 0
        if row_numbers:
            yield row_numbers, batch


def measure_sheets(
    batches: Iterable[pa.RecordBatch], header_names: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Yield a ``SHEET_EXTENT`` record per sheet of each workbook, passing through all columns except ``file_bytes``."""
    for batch in batches:
        metadata = batch.drop_columns("file_bytes")
        for index, content in enumerate(batch["file_bytes"]):
            stats_batch = pa.RecordBatch.from_pylist(
                _collect_workbook_stats(content.as_py() or b"", header_names),
                SHEET_EXTENT,
            )
            repeated_metadata = metadata.take(pa.repeat(index, len(stats_batch)))
            yield pa.record_batch(
                repeated_metadata.columns + stats_batch.columns,
                metadata.column_names + stats_batch.column_names,
            )


def _collect_workbook_stats(
    content: bytes, header_names: Mapping[str, str]
) -> list[dict]:
    workbook_status = _SheetReadStatus()
    sheet_stats = []
    with workbook_status.noting_damage():
        for sheet_pos, (name, rows) in enumerate(xlsx.read_sheets(content), 1):
            sheet_stats.append(
                {"sheet_pos": sheet_pos, "sheet": name}
                | _compute_sheet_stats(rows, header_names)
            )
    return sheet_stats or [
        {"sheet_pos": 0} | _unreadable_sheet_stats(workbook_status.detail)
    ]


def _compute_sheet_stats(
    rows: Iterator[xlsx.SheetRow], header_names: Mapping[str, str]
) -> dict:
    status = _SheetReadStatus()
    n_columns = 0
    n_cells = 0
    with status.noting_damage():
        for row_number, cells in rows:
            status.last_row, n_columns = row_number, max(n_columns, len(cells))
            if row_number == 1:
                status.header = [header_names.get(text, text) for text in cells]
            else:
                status.n_rows += 1
                n_cells += len(cells) - cells.count(None)
    if status.fault:
        return _unreadable_sheet_stats(status.detail)
    return {
        "header": status.header,
        "n_rows": status.n_rows,
        "n_columns": n_columns,
        "n_cells": n_cells,
    }


def _unreadable_sheet_stats(detail: str | None) -> dict:
    return {
        "header": [],
        "fault": UNREADABLE,
        "detail": detail,
        "n_rows": 0,
        "n_columns": 0,
        "n_cells": 0,
    }


def _size(cells: list[str | None]) -> int:
    return _CELL_BYTES * (len(cells) + 1) + sum(map(len, filter(None, cells)))
