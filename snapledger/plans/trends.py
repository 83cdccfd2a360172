"""Dashboard history: the front page as of each date, and every ranking broken down by period.

Both are aggregated from tallies, so neither scans the ledger. Windows and arrays hold at most one row per date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from snapledger.model import CHANGE_TYPES
from snapledger.operators.columns import union_by_name
from snapledger.operators.joins import local_frame
from snapledger.plans import pages
from snapledger.plans.tallies import (
    rank_top_labels,
    select_ranking_tallies,
    rankings_from_tallies,
    timeline_from_tallies,
)
from snapledger.sources.schemas import LONG, TEXT, build_schema
from snapledger.sources.store import Dataset, Store

MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "semester": 6, "year": 12}

_LAYER_SCHEMA = build_schema(
    page=TEXT,
    series=TEXT,
    position=LONG,
    label=TEXT,
    periods=ArrayType(TEXT),
    counts=ArrayType(LONG),
    n_undated=LONG,
)
TRENDS = Dataset("trend_layers", _LAYER_SCHEMA, ("page",), "json", publication="trends")

_RANKING_LABEL_KEY = ["change_type", "section", "label"]


def overview_history(
    tallies: DataFrame, sizes: DataFrame, absent: pages.AbsentColumns = ()
) -> DataFrame:
    """Compute the front page's metrics and rankings ``as_of`` each run date and each snapshot date in ``sizes``.

    Undated entries count from the first date, so the last state matches the current page, except for its size chart.
    ``n_prev`` and ``position_prev`` hold the previous date's values, or null if the label was not ranked on that date.
    """
    timeline = timeline_from_tallies(tallies)
    dates = sorted(
        timeline.select("run_date")
        .union(sizes.select("snapshot_date"))
        .dropna()
        .distinct()
        .collect()
    )
    steps = [(step, date) for step, (date,) in enumerate(dates)]
    calendar = F.broadcast(
        local_frame(tallies.sparkSession, steps, "step int, as_of date")
    )

    def with_step(df: DataFrame, date_column: str) -> DataFrame:
        return df.join(
            calendar.withColumnRenamed("as_of", date_column), date_column, "left"
        ).fillna({"step": 0})

    ranking_tallies = with_step(
        select_ranking_tallies(tallies, pages.OVERVIEW_RANKINGS, absent), "run_date"
    )
    states = union_by_name(
        _catalog_states(with_step(sizes, "snapshot_date"), len(steps)),
        _headline_states(with_step(timeline, "run_date"), len(steps), absent),
        _ranking_states(ranking_tallies, len(steps)),
    )
    return (
        _with_previous_values(states)
        .join(calendar, "step")
        .selectExpr(
            "as_of",
            "change_type AS subject",
            "section",
            "bigint(position) AS position",
            "label",
            "n",
            "bigint(position_prev) AS position_prev",
            "n_prev",
        )
    )


def _forward_fill(df: DataFrame, key: Sequence[str], n_steps: int) -> DataFrame:
    """Forward-fill each key's row over every ``step`` until its next row, and add ``total``, the running sum of ``n``."""
    window = Window.partitionBy(*key).orderBy("step")
    intervals = df.withColumns(
        {
            "total": F.sum("n").over(window),
            "until": F.lead("step", 1, n_steps).over(window),
        }
    )
    return intervals.withColumn(
        "step", F.explode(F.sequence("step", F.col("until") - 1))
    ).drop("until")


def _catalog_states(sizes: DataFrame, n_steps: int) -> DataFrame:
    initial_state = local_frame(sizes.sparkSession, [(0, 0)], "step int, n bigint")
    latest_file = F.max(F.struct("position", "snapshot_date", "n")).alias("last")
    files = union_by_name(sizes, initial_state).groupBy("step").agg(latest_file)
    states = files.selectExpr(
        "step",
        "'catalog' AS change_type",
        "string(last.snapshot_date) AS label",
        "last.n",
    )
    return _forward_fill(states, ["change_type"], n_steps).selectExpr(
        "step", "change_type", "'latest' AS section", "1 AS position", "label", "n"
    )


def _headline_states(
    timeline: DataFrame, n_steps: int, absent: pages.AbsentColumns
) -> DataFrame:
    zero_counts = [(change_type, 0, 0) for change_type in CHANGE_TYPES]
    initial_state = local_frame(
        timeline.sparkSession, zero_counts, "change_type string, step int, n bigint"
    )
    aggregates = F.sum("n").alias("n"), F.max(F.struct("run_date", "n")).alias("last")
    runs = (
        union_by_name(timeline, initial_state)
        .groupBy("change_type", "step")
        .agg(*aggregates)
    )
    last_run_count = F.when(pages.is_absent("obtained_on", absent), 0).otherwise(
        F.col("last.n")
    )
    return _forward_fill(
        runs.withColumn("in_last_run", last_run_count), ["change_type"], n_steps
    ).selectExpr(
        "step",
        "change_type",
        "1 AS position",
        "stack(2, 'total', string(NULL), total, 'last_run', string(last.run_date), in_last_run) AS (section, label, n)",
    )


def _ranking_states(ranking_tallies: DataFrame, n_steps: int) -> DataFrame:
    """Rank labels by their running total on each date.

    A label's states are generated in one task, which keeps only its top N per date to avoid shuffling them all.
    """
    counts = ranking_tallies.groupBy(*_RANKING_LABEL_KEY, "step").agg(
        F.sum("n").alias("n")
    )
    running_totals = _forward_fill(counts, _RANKING_LABEL_KEY, n_steps).selectExpr(
        "step", *_RANKING_LABEL_KEY, "total AS n"
    )
    return rank_top_labels(running_totals, pages.OVERVIEW_RANKINGS, "step").withColumn(
        "ranked_label", F.col("label")
    )


def _with_previous_values(states: DataFrame) -> DataFrame:
    window = Window.partitionBy("change_type", "section", "ranked_label").orderBy(
        "step"
    )
    in_previous_step = F.lag("step").over(window) == F.col("step") - 1
    return states.withColumns(
        {
            f"{name}_prev": F.when(in_previous_step, F.lag(name).over(window))
            for name in ("position", "n")
        }
    )


def trend_series(
    tallies: DataFrame, period: str = "month", absent: pages.AbsentColumns = ()
) -> DataFrame:
    """Build the stacked chart layers for each ranking: one row per label, with ``counts`` for consecutive ``periods``.

    All charts share one continuous axis from the first run to the last; each period is labelled by its first month.
    Labels outside a ranking's top N are grouped into a final layer with a null label, and undated entries are counted
    in ``n_undated``, so a chart's layers sum to its ledger's entry count.
    """
    months = MONTHS_PER_PERIOD[period]
    period_index = F.expr(
        f"int((12 * year(run_date) + month(run_date) - 1) div {months})"
    ).alias("period")
    first, last = tallies.agg(F.min(period_index), F.max(period_index)).first()
    axis = (
        F.array().cast("array<int>")
        if first is None
        else F.sequence(F.lit(first), F.lit(last))
    )

    # Safe to broadcast: the row count is bounded by the ranking limits.
    top_labels = F.broadcast(
        rankings_from_tallies(tallies, pages.PAGE_RANKINGS, absent).drop("n")
    )
    ranked = (
        select_ranking_tallies(tallies, pages.PAGE_RANKINGS, absent)
        .join(top_labels, _RANKING_LABEL_KEY, "left")
        .withColumns(
            {
                "label": F.when(F.isnotnull("position"), F.col("label")),
                "position": F.coalesce(
                    "position", pages.ranking_limit(pages.PAGE_RANKINGS) + 1
                ),
            }
        )
    )
    layer_keys = ["change_type", "section", "position", "label"]
    layers = (
        ranked.groupBy(*layer_keys, period_index)
        .agg(F.sum("n").alias("n"))
        .groupBy(*layer_keys)
        .agg(
            F.map_from_entries(
                F.collect_list(F.when(F.isnotnull("period"), F.struct("period", "n")))
            ).alias("dated"),
            F.sum(F.when(F.isnull("period"), F.col("n")).otherwise(0)).alias(
                "n_undated"
            ),
        )
    )
    period_labels = F.transform(
        axis,
        lambda i: F.format_string(
            "%04d-%02d", F.floor(i * months / 12), i * months % 12 + 1
        ),
    )
    counts = F.transform(axis, lambda i: F.zeroifnull(F.try_element_at("dated", i)))
    return layers.select(
        *layer_keys, period_labels.alias("periods"), counts.alias("counts"), "n_undated"
    ).withColumnRenamed("section", "series")


def publish_trends(
    tallies: DataFrame,
    store: Store,
    period: str = "month",
    absent: pages.AbsentColumns = (),
) -> None:
    """Write :func:`trend_series` as JSON Lines partitioned by page, overwriting the previous output."""
    store.replace(
        TRENDS,
        trend_series(tallies, period, absent).withColumnRenamed("change_type", "page"),
    )
