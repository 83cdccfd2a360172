"""Models that predict missing divisions, missing tuition values and removal risk for the registry.

All models are linear, and training only aggregates sums across partitions. The two regressions hash their features,
including the institution, into ``n_features`` buckets; set it to several times the number of institutions.
"""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.functions.text import fill_null, folded
from snapledger.operators.joins import null_safe_join
from snapledger.session import pin
from snapledger.sources.archive import Archive
from snapledger.sources.lookup import DivisionLookup

TRAIN = "train"
TEST = "test"
NUM_HASHED_FEATURES = 1 << 15

_HOLDOUT_MODULUS = 5
_MAX_ITERATIONS = 30

# Regularisation strength, in rows: the support a rare feature needs before it affects the prediction.
_TUITION_REG_PARAM = 4.0
_RISK_REG_PARAM = 12.0

_OFFER_CATEGORICAL_COLUMNS = ("study_level", "sector", "modality", "field_broad")


def _assign_split(is_labelled: Column, unlabelled_role: str) -> Column:
    """Split labelled programmes into train and test sets by ``program_id``; all others get ``unlabelled_role``."""
    split = F.when(F.col("program_id") % _HOLDOUT_MODULUS == 0, TEST).otherwise(TRAIN)
    return F.when(is_labelled, split).otherwise(unlabelled_role)


def _feature_terms(features: dict[str, Column]) -> Column:
    """Encode features as terms such as ``sector=oficial``. Nulls also get a term, as they are often informative."""
    return F.array(
        *[
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in features.items()
        ]
    )


def _offer_features(categorical_columns: Sequence[str]) -> dict[str, Column]:
    return {name: folded(name) for name in categorical_columns} | {
        "institution_id": F.col("institution_id"),
        "duration_periods": F.col("duration_periods"),
    }


def _log_bucket(column: str) -> Column:
    return F.floor(2 * F.log(column))


def _with_features(df: DataFrame, n_features: int) -> DataFrame:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=n_features, binary=True
    ).transform(df)


def suggest_division(archive: Archive, lookup: DivisionLookup) -> DataFrame:
    """Predict a division for each programme in the latest snapshot from its name and knowledge core.

    Uses complement naive Bayes, which is robust to class imbalance. The field columns are excluded from the features
    because the goal is to classify programmes whose field is missing from the lookup.
    """
    latest = archive.first_rows(
        archive.latest_snapshots(), ["program_name", "knowledge_core", "field_detailed"]
    )
    tokens = F.regexp_extract_all(
        F.lower(fill_null("program_name", "")), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    programs = pin(
        lookup.with_certain_division(latest).select(
            "program_id",
            _assign_split(F.isnotnull("division"), "unlabelled").alias("role"),
            F.col("division").alias("known_division"),
            F.concat(
                tokens, _feature_terms({"knowledge_core": folded("knowledge_core")})
            ).alias("terms"),
        )
    )
    # The classes are the lookup's divisions. The majority class sorts first and is the fallback when no term is known.
    class_counts = (
        programs.filter(F.col("role") == TRAIN)
        .groupBy("known_division")
        .count()
        .collect()
    )
    divisions = [
        division
        for division, _ in sorted(class_counts, key=lambda row: (-row[1], row[0]))
    ]
    scored = programs
    suggestion = F.lit(None).cast("string")
    if divisions:
        scored = programs.join(
            _predict_divisions(programs, divisions), "program_id", "left"
        )
        suggestion = F.get(F.lit(divisions), F.zeroifnull("likeliest"))
    return scored.select(
        "program_id", "role", "known_division", suggestion.alias("suggested_division")
    )


def _predict_divisions(programs: DataFrame, divisions: Sequence[str]) -> DataFrame:
    """Return, for each programme, the index of the division in whose complement its terms are least frequent.

    The vocabulary stays in a DataFrame instead of being collected to the driver.
    """
    program_terms = programs.withColumn("term", F.explode(F.array_distinct("terms")))
    complement_counts = F.array(
        *[F.count_if(F.col("known_division") != division) + 1 for division in divisions]
    )
    vocabulary = pin(
        program_terms.filter(F.col("role") == TRAIN)
        .groupBy("term")
        .agg(complement_counts.alias("outside"))
    )
    totals = vocabulary.agg(
        *[F.sum(F.get("outside", index)) for index in range(len(divisions))]
    ).first()
    term_weight = F.log(F.get(F.lit(list(totals)), F.col("place")) / F.col("n"))
    return (
        null_safe_join(program_terms.select("program_id", "term"), vocabulary, ["term"])
        .selectExpr("program_id", "posexplode(outside) AS (place, n)")
        .groupBy("program_id", "place")
        .agg(F.sum(term_weight.cast("decimal(18,9)")).alias("score"))
        .groupBy("program_id")
        .agg(F.min_by("place", F.struct(-F.col("score"), "place")).alias("likeliest"))
    )


def impute_tuition(
    archive: Archive, n_features: int = NUM_HASHED_FEATURES
) -> DataFrame:
    """Estimate tuition for each programme in the latest snapshot using ridge regression with a log-tuition target."""
    features = _offer_features(
        [*_OFFER_CATEGORICAL_COLUMNS, "field_narrow", "periodicity", "department"]
    )
    programs = pin(
        archive.first_rows(
            archive.latest_snapshots(), [*features, "credits", "tuition"]
        ).select(
            "program_id",
            _assign_split(F.col("tuition") > 0, "missing").alias("role"),
            "tuition",
            _feature_terms(features | {"credits": _log_bucket("credits")}).alias(
                "terms"
            ),
        )
    )
    features_df = _with_features(programs, n_features)
    train_df = features_df.filter(F.col("role") == TRAIN).withColumn(
        "label", F.log("tuition")
    )
    n_train, min_label, max_label = train_df.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        scored = programs
        estimate = F.lit(math.exp(min_label) if n_train else None).cast("double")
    else:
        regression = LinearRegression(
            solver="l-bfgs",
            regParam=_TUITION_REG_PARAM / n_train,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        scored = regression.fit(train_df).transform(features_df)
        estimate = F.exp(
            F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
        )
    return scored.select("program_id", "role", "tuition", estimate.alias("estimate"))


def removal_risk(
    archive: Archive, horizon: int = 6, n_features: int = NUM_HASHED_FEATURES
) -> DataFrame:
    """Estimate each programme's removal probability as of ``horizon`` snapshots ago, with the outcome in ``gone``.

    A logistic regression is trained on programmes seen before the cutoff, labelled by whether they were absent at the
    cutoff. Later snapshots are used only to compute ``gone``. A horizon of 0 scores the latest snapshot.
    """
    snapshots = archive.snapshots()
    history = (
        snapshots[: len(snapshots) - horizon] if len(snapshots) >= horizon + 2 else []
    )
    features = _offer_features(_OFFER_CATEGORICAL_COLUMNS)
    feature_struct = F.struct(*features, "tuition")
    at_cutoff = F.col("step") == len(history) - 1
    programs = pin(
        archive.clean_rows(history)
        .groupBy("program_id")
        .agg(
            F.min_by(
                feature_struct, F.when(~at_cutoff, F.struct("step", "row_pos"))
            ).alias("first_sighting"),
            F.min_by(feature_struct, F.when(at_cutoff, F.col("row_pos"))).alias(
                "at_cutoff"
            ),
        )
    )

    def build_features(struct_column: str) -> DataFrame:
        rows = programs.filter(F.isnotnull(struct_column)).select(
            "*", f"{struct_column}.*"
        )
        terms = _feature_terms(features | {"tuition": _log_bucket("tuition")})
        return _with_features(rows.withColumn("terms", terms), n_features)

    train_df = build_features("first_sighting").withColumn(
        "label", F.isnull("at_cutoff").cast("double")
    )
    n_train, base_rate = train_df.agg(
        F.count("*"), F.zeroifnull(F.avg("label"))
    ).first()
    scored = build_features("at_cutoff")
    risk = F.lit(base_rate)
    if 0 < base_rate < 1:
        regression = LogisticRegression(
            regParam=_RISK_REG_PARAM / n_train,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        scored = regression.fit(train_df).transform(scored)
        risk = vector_to_array(F.col("probability"))[1]

    remaining = (
        archive.clean_rows(snapshots[-1:])
        .select("program_id", F.lit(True).alias("remains"))
        .distinct()
    )
    cutoff_date = F.lit(history[-1].date if history else None).cast("date")
    return (
        scored.select("program_id", risk.alias("risk"))
        .join(remaining, "program_id", "left")
        .select(
            "program_id",
            cutoff_date.alias("cutoff_date"),
            F.isnull("remains").alias("gone"),
            "risk",
        )
    )
