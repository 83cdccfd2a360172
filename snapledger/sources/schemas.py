"""Explicit schemas for the input tables and the stored ledger."""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from snapledger.model import ATTRIBUTE_COLUMNS, SHEET_COLUMNS

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(
    *column_groups: Mapping[str, DataType], **columns: DataType
) -> StructType:
    """Build a schema from the name-to-type mappings in order, followed by the columns passed by keyword."""
    return StructType(
        [
            StructField(name, data_type)
            for group in (*column_groups, columns)
            for name, data_type in group.items()
        ]
    )


_SHEET_COLUMN_TYPES = dict.fromkeys(SHEET_COLUMNS, TEXT) | {
    "institution_id": LONG,
    "credits": INT,
    "duration_periods": INT,
}

# Ledgers are edited manually, so even credits are typed as strings.
LEDGER_COLUMN_TYPES = _SHEET_COLUMN_TYPES | {"credits": TEXT}
_ENTRY_FIELDS = (
    {"row_pos": LONG}
    | LEDGER_COLUMN_TYPES
    | {"obtained_on": TEXT, "status": TEXT, "division": TEXT}
)
_MODIFICATION_FIELDS = {
    f"{name}_prev": LEDGER_COLUMN_TYPES[name] for name in ATTRIBUTE_COLUMNS
} | {"change_summary": TEXT}

ARCHIVE_FILES = build_schema(
    file_id=LONG,
    file_name=TEXT,
    arrived_at=TIMESTAMP,
    readable=BooleanType(),
    absent_columns=ArrayType(TEXT),
)
ARCHIVE_ROWS = build_schema({"file_id": LONG, "row_pos": LONG}, _SHEET_COLUMN_TYPES)
PORTAL_ROWS = build_schema(
    {"row_pos": LONG},
    _SHEET_COLUMN_TYPES,
    institution_status=TEXT,
    program_status=TEXT,
    academic_level=TEXT,
)
FIELD_DIVISIONS = build_schema(row_pos=LONG, field_detailed=TEXT, division=TEXT)

# Schemas of the ledger files exchanged with other tools, keyed by change type.
LEDGER_FILES = {
    "added": build_schema(_ENTRY_FIELDS),
    "removed": build_schema(_ENTRY_FIELDS),
    "modified": build_schema(_ENTRY_FIELDS, _MODIFICATION_FIELDS),
}
LEDGER_BATCHES = build_schema(
    {"batch_seq": LONG, "sent_at": TIMESTAMP, "change_type": TEXT},
    _ENTRY_FIELDS,
    _MODIFICATION_FIELDS,
)
LEGACY_LEDGER = build_schema(
    {"change_type": TEXT, "version_key": TEXT},
    _ENTRY_FIELDS,
    credits_new=TEXT,
    credits_prev=TEXT,
)

# Stored entries start with typed key columns, followed by their cell values as strings.
_IDENTITY_FIELDS = {
    "origin": TEXT,
    "batch_seq": LONG,
    "change_type": TEXT,
    "program_id": LONG,
    "run_date": DATE,
}
STORED_LEDGER = build_schema(
    _IDENTITY_FIELDS,
    _ENTRY_FIELDS,
    _MODIFICATION_FIELDS,
    previous_date=DATE,
    copies=LONG,
)
STORED_LEGACY_LEDGER = build_schema(
    _IDENTITY_FIELDS,
    _ENTRY_FIELDS,
    version_key=TEXT,
    credits_new=TEXT,
    credits_prev=TEXT,
)

LISTING_VIEWS = build_schema(
    view_id=LONG,
    change_type=TEXT,
    study_level=TEXT,
    sector=TEXT,
    division=TEXT,
    modality=TEXT,
    department=TEXT,
    run_date=DATE,
    changed_field=TEXT,
    search_text=TEXT,
)
WORKBOOKS = build_schema(
    workbook_id=LONG,
    folder=TEXT,
    file_name=TEXT,
    arrived_at=TIMESTAMP,
    file_bytes=BinaryType(),
)
HEADER_NAMES = build_schema(row_pos=LONG, header=TEXT, column_name=TEXT)
# Outcome of each workbook submitted to a ledger import.
IMPORT_LOG = build_schema(
    workbook_id=LONG,
    folder=TEXT,
    file_name=TEXT,
    change_type=TEXT,
    outcome=TEXT,
    detail=TEXT,
    headers=ArrayType(TEXT),
    absent_columns=ArrayType(TEXT),
    last_run_date=DATE,
    fingerprint=LONG,
)
# Metadata recorded for each imported download in addition to the ARCHIVE_FILES columns.
IMPORTED_FILE = build_schema(
    folder=TEXT,
    snapshot_date=DATE,
    fault=TEXT,
    detail=TEXT,
    clean_rows=LONG,
    footer_start=LONG,
    fingerprint=LONG,
)
