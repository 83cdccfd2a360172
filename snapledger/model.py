"""The registry's data model: column definitions, change types and display labels."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
)

ADDED = "added"
REMOVED = "removed"
MODIFIED = "modified"
CHANGE_TYPES = (ADDED, REMOVED, MODIFIED)

# Labels shown in ledgers and reports.
ACTIVE = "Activo"
INACTIVE = "Inactivo"
UNCLASSIFIED = "Sin clasificar"
NOT_AVAILABLE = "N/A"
OTHER_FIELD = "Otro"
UNKNOWN_FIELD = "Desconocido"
OTHER_CHANGE = "Cambio en otros campos"
NO_CHANGES_MESSAGE = "Sin novedades este día."
DASH = "—"

MONEY = DecimalType(18, 2)

# Schema of a cleaned programme row, in source sheet order.
PROGRAM_TYPES: dict[str, DataType] = {
    "institution_id": LongType(),
    "institution_name": StringType(),
    "sector": StringType(),
    "department": StringType(),
    "municipality": StringType(),
    "program_id": LongType(),
    "program_name": StringType(),
    "modality": StringType(),
    "credits": IntegerType(),
    "duration_periods": IntegerType(),
    "periodicity": StringType(),
    "tuition": MONEY,
    "admission_periodicity": StringType(),
    "registered_on": DateType(),
    "field_broad": StringType(),
    "field_narrow": StringType(),
    "field_detailed": StringType(),
    "knowledge_core": StringType(),
    "study_level": StringType(),
}
PROGRAM_COLUMNS = tuple(PROGRAM_TYPES)
ATTRIBUTE_COLUMNS = tuple(name for name in PROGRAM_COLUMNS if name != "program_id")

# Source sheets store the key as free text in the program_code column.
SHEET_COLUMNS = tuple(
    "program_code" if name == "program_id" else name for name in PROGRAM_COLUMNS
)
REQUIRED_SHEET_COLUMNS = ("program_code", "credits", "registered_on")

# Columns compared to detect modified programmes, in the order they appear in change summaries.
TRACKED_COLUMNS = ("modality", "credits", "tuition", "municipality", "study_level")

# Number of footer rows (notices) at the end of every download.
NOTICE_ROWS = 2
