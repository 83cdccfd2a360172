"""Entity resolution for programmes and institutions whose codes or names change."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.text import folded
from snapledger.operators.components import connected_components
from snapledger.operators.diff import on_both_sides
from snapledger.operators.joins import null_safe_join, salted_join
from snapledger.operators.similarity import find_similar_texts
from snapledger.plans.history import offer_key
from snapledger.session import pin
from snapledger.sources.archive import Archive

NAME_SIMILARITY_THRESHOLD = Fraction(4, 5)


def _get_added_and_removed_programs(
    archive: Archive, columns: Sequence[str]
) -> DataFrame:
    """Return the first row of each added or removed programme per snapshot pair, with an ``is_added`` flag."""
    unmatched = archive.aligned_pairs(columns).filter(~on_both_sides())
    rows = unmatched.withColumn("row", F.coalesce("current", "previous"))
    return rows.select(
        "run_date", "program_id", F.isnull("previous").alias("is_added"), "row.*"
    )


def recoded_programs(archive: Archive) -> DataFrame:
    """Detect code changes by matching each run's removals and additions on the offer key, skipping ambiguous matches."""
    key = offer_key()
    programs = _get_added_and_removed_programs(
        archive, ["institution_id", "program_name", "municipality", "credits"]
    )
    offers = (
        programs.withColumns(key)
        .dropna(subset=list(key))
        .groupBy("run_date", *key)
        .agg(
            F.expr("count(*) = 2 AND count_if(is_added) = 1 AS is_unambiguous"),
            F.min_by("program_id", "is_added").alias("old_program_id"),
            F.max_by("program_id", "is_added").alias("new_program_id"),
            F.min_by("credits", "is_added").alias("credits_before"),
            F.max_by("credits", "is_added").alias("credits_after"),
        )
    )
    return offers.filter("is_unambiguous").select(
        "run_date",
        "old_program_id",
        "new_program_id",
        "institution_id",
        "credits_before",
        "credits_after",
    )


def renamed_program_matches(
    archive: Archive, threshold: Fraction = NAME_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Match removed and added programmes within a run and institution whose name similarity is at least ``threshold``.

    Duplicate names produce many-to-many matches, so the join is salted to distribute each name's pairs across tasks.
    """
    blocking_keys = ["run_date", "institution_id"]
    programs = _get_added_and_removed_programs(
        archive, ["institution_id", "program_name"]
    ).filter(F.isnotnull("institution_id"))
    normalized = pin(
        programs.select(
            *blocking_keys,
            "program_id",
            "is_added",
            folded("program_name").alias("name")
        )
    )
    removed = normalized.filter("NOT is_added")
    added = normalized.filter("is_added")
    old_programs = removed.selectExpr(
        *blocking_keys, "name AS left_text", "program_id AS old_program_id"
    )
    new_programs = added.selectExpr(
        *blocking_keys, "name AS right_text", "program_id AS new_program_id"
    )
    matched = pin(
        find_similar_texts(removed, added, blocking_keys, "name", threshold).join(
            old_programs, [*blocking_keys, "left_text"]
        )
    )
    return salted_join(
        matched, [new_programs], [*blocking_keys, "right_text"], "old_program_id"
    ).select(
        "run_date", "old_program_id", "new_program_id", "institution_id", "similarity"
    )


def _with_component(
    df: DataFrame, node_column: str, components: DataFrame, output_column: str
) -> DataFrame:
    labelled = null_safe_join(
        df, components.withColumnRenamed("node", node_column), [node_column], "left"
    )
    return labelled.withColumn(
        output_column, F.coalesce("component", node_column)
    ).drop("component")


def program_lineage(archive: Archive) -> DataFrame:
    """Assign each programme a stable ``lineage_id``: the smallest code in its chain of code changes."""
    components = connected_components(
        recoded_programs(archive), "old_program_id", "new_program_id"
    )
    date_ranges = (
        archive.clean_rows(archive.snapshots())
        .groupBy("program_id")
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
        )
    )
    members = pin(_with_component(date_ranges, "program_id", components, "lineage_id"))
    lineages = members.groupBy("lineage_id").agg(
        F.count("*").alias("n_codes"),
        F.max(F.struct("last_seen", "program_id"))["program_id"].alias(
            "latest_program_id"
        ),
        F.min("first_seen").alias("first_seen"),
    )
    return null_safe_join(
        members.select("program_id", "lineage_id"), lineages, ["lineage_id"]
    )


def institution_groups(archive: Archive) -> DataFrame:
    """Group institution codes linked, directly or transitively, by a shared name or programme across all snapshots."""
    rows = archive.clean_rows(archive.snapshots()).filter(F.isnotnull("institution_id"))
    deduplicated = rows.select(
        "institution_id", "institution_name", "program_id"
    ).distinct()
    normalized = pin(
        deduplicated.withColumn("institution_name", folded("institution_name"))
    )

    def build_edges(attribute: str) -> DataFrame:
        """Link institutions that share an attribute value to their smallest ID, avoiding an all-pairs join."""
        institutions = (
            normalized.select(attribute, "institution_id").dropna().distinct()
        )
        hubs = institutions.groupBy(attribute).agg(
            F.min("institution_id").alias("hub"), F.count("*").alias("n_holders")
        )
        return null_safe_join(
            institutions, hubs.filter("n_holders > 1"), [attribute]
        ).select("institution_id", "hub")

    edges = build_edges("institution_name").union(build_edges("program_id"))
    components = connected_components(edges, "institution_id", "hub")
    grouped = _with_component(normalized, "institution_id", components, "group_id")
    group_sizes = grouped.groupBy("group_id").agg(
        F.count_distinct("institution_id").alias("n_institutions"),
        F.count_distinct("program_id").alias("n_programs"),
    )
    return null_safe_join(
        grouped.select("institution_id", "group_id").distinct(),
        group_sizes,
        ["group_id"],
    )
