"""Clean and parse raw downloaded rows into typed programme rows."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.functions.dates import lenient_date
from snapledger.functions.numbers import lenient_integer, money

# The monitored subset of the registry: active postgraduate programmes at active institutions.
POSTGRADUATE_SCOPE = {
    "institution_status": "Activo",
    "program_status": "Activo",
    "academic_level": "Posgrado",
}


def in_scope(scope: Mapping[str, str] = POSTGRADUATE_SCOPE) -> Column:
    """Return a predicate that is true when every column in ``scope`` exactly matches its expected value."""
    return reduce(
        and_, (F.col(name) == expected for name, expected in scope.items()), F.lit(True)
    )


def clean_key(df: DataFrame) -> DataFrame:
    """Parse ``program_code`` into ``program_id`` and drop rows without a valid ID."""
    return df.withColumn("program_id", lenient_integer("program_code")).filter(
        F.isnotnull("program_id")
    )


def clean_programs(df: DataFrame) -> DataFrame:
    """Parse raw rows after footer removal. Labels are unchanged; ``tuition_text`` preserves the raw tuition."""
    return clean_key(df).withColumns(
        {
            "credits": F.zeroifnull("credits"),
            "tuition_text": F.col("tuition"),
            "tuition": money("tuition"),
            "registered_on": lenient_date("registered_on"),
        }
    )
