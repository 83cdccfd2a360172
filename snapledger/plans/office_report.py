"""Build the dashboard's ledger pages for every office from imported ledgers that may be missing any column.

Each ledger's column list is treated as data, so a single plan covers all offices: metrics are computed as if every
column were present, then filtered using the import log.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.functions.text import fill_null
from snapledger.model import MODIFIED, UNCLASSIFIED, UNKNOWN_FIELD
from snapledger.operators.columns import FALLBACK_COLUMNS, union_by_name, melt
from snapledger.operators.joins import broadcast_if_small
from snapledger.operators.ranking import top_n_per_group
from snapledger.plans import pages
from snapledger.plans.digest import PREVIEW_COLUMNS
from snapledger.plans.divisions import TOP_DIVISIONS
from snapledger.plans.listings import DISPLAY_COLUMNS

_SCOPE_COLUMNS = ["folder"]
_LEDGER_KEY = [*_SCOPE_COLUMNS, "change_type"]


def build_office_pages(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Build series rows per ``folder`` for the imported ``files``, which list their columns in ``headers``.

    Rankings and timelines on missing columns are omitted. If the summary column is missing, every first field is
    unknown; if the code column is missing, modified rows are counted instead of distinct programmes. The
    ``listing_columns`` and ``preview_columns`` sections list the columns available to listings and digests.
    """
    ledger_headers = broadcast_if_small(files.select(*_LEDGER_KEY, "headers"))
    summary = F.when(_has_column("change_summary"), F.col("change_summary")).otherwise(
        UNKNOWN_FIELD
    )
    rows = entries.join(ledger_headers, _LEDGER_KEY).withColumn(
        "change_summary", summary
    )
    timeline = pages.run_timeline(entries, _SCOPE_COLUMNS)

    section = F.col("section")
    headlines = pages.headline_rows(timeline, files.select(*_LEDGER_KEY)).join(
        ledger_headers, _LEDGER_KEY
    )
    sections = [
        headlines.withColumn(
            "n",
            F.when(
                (section == "total") | _has_column("obtained_on"), F.col("n")
            ).otherwise(0),
        ),
        pages.timeline_rows(timeline, _SCOPE_COLUMNS)
        .join(ledger_headers, _LEDGER_KEY)
        .filter(_has_column("obtained_on")),
        pages.facet_profile(rows, pages.PAGE_RANKINGS, _SCOPE_COLUMNS)
        .join(ledger_headers, _LEDGER_KEY)
        .filter(_has_column(section) | (section == "first_field")),
        _top_modified(rows),
        _shown_columns(files),
    ]
    return union_by_name(
        *[pages.to_series_rows(section_df, _SCOPE_COLUMNS) for section_df in sections]
    )


def _has_column(column: Column | str) -> Column:
    return F.array_contains("headers", column)


def _top_modified(entries: DataFrame) -> DataFrame:
    distinct_key = F.when(_has_column("program_code"), F.col("program_id")).otherwise(
        F.col("row_pos")
    )
    counts = (
        entries.filter(
            (F.col("change_type") == MODIFIED)
            & _has_column("division")
            & distinct_key.isNotNull()
        )
        .groupBy(*_LEDGER_KEY, fill_null("division", UNCLASSIFIED).alias("label"))
        .agg(F.count_distinct(distinct_key).alias("n"))
    )
    top_divisions = top_n_per_group(
        counts, _LEDGER_KEY, [F.desc("n"), "label"], TOP_DIVISIONS
    )
    return top_n_per_group(
        top_divisions, _LEDGER_KEY, ["n", "label"], TOP_DIVISIONS
    ).withColumn("section", F.lit("top_modified"))


def _shown_columns(files: DataFrame) -> DataFrame:
    change_type = F.col("change_type")
    display_columns = F.coalesce(
        *[
            F.when(change_type == name, F.lit(list(columns)))
            for name, columns in DISPLAY_COLUMNS.items()
        ]
    )
    preview_columns = F.filter(F.lit(list(PREVIEW_COLUMNS)), _has_column)
    section_columns = {
        "listing_columns": F.filter(display_columns, _has_column),
        "preview_columns": F.when(
            F.size(preview_columns) > 0, preview_columns
        ).otherwise(F.slice("headers", 1, FALLBACK_COLUMNS)),
    }
    exploded = files.select(
        *_LEDGER_KEY, melt(section_columns, "section", "names")
    ).selectExpr("*", "posexplode(names) AS (at, label)")
    return exploded.withColumns(
        {"position": F.col("at") + 1, "n": F.lit(None).cast("bigint")}
    )
