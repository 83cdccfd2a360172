"""DuckDB reference SQL for the cell function queries."""

from snapledger.queries import common_sql as sql


def _select_from_archive(column: str, value: str) -> str:
    return f"SELECT file_id, row_pos, {column}, {value} AS value FROM archive_rows"


def _select_from_ledgers(column: str, value: str) -> str:
    return f"WITH {sql.LEDGER_CTES} SELECT change_type, row_pos, {column}, {value} AS value FROM ledgers"


LENIENT_NUMBER = _select_from_archive("tuition", sql.plain(sql.number("tuition")))
LENIENT_DATE = _select_from_archive("registered_on", sql.date("registered_on"))
INT_OR_ZERO = _select_from_ledgers(
    "credits", f"if(credits IS NULL, 0, try_cast({sql.whole('credits')} AS INT))"
)
PARSE_GROUPED_NUMBER = _select_from_ledgers(
    "credits", sql.number("replace(credits, ',', '')") + "::DOUBLE"
)
PARSE_DATE_MULTI = _select_from_ledgers("obtained_on", sql.date("obtained_on"))
FORMAT_DATE = _select_from_ledgers(
    "obtained_on", "coalesce(strftime(run_date, '%d/%m/%Y'), '')"
)
DISPLAY_STRING = _select_from_ledgers("tuition", sql.displayed("tuition"))
FORMAT_GROUPED_NUMBER = _select_from_ledgers("tuition", sql.format_grouped("tuition"))
FILL_LABEL = _select_from_ledgers("division", "coalesce(division, 'Sin clasificar')")
TRUNCATE_LABEL = _select_from_ledgers(
    "program_name", "left(coalesce(program_name, ''), 40)"
)
FIRST_CHANGED_FIELD = f"WITH {sql.LEDGER_CTES} SELECT row_pos, change_summary, first_field AS value FROM modifications"
DATE_FROM_FILENAME = (
    f"SELECT workbook_id, file_name, {sql.FILE_DATE} AS value FROM workbooks"
)
