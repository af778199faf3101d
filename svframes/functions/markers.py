"""Column expressions for naming and classifying repeat markers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from svframes.functions.text import (
    null_as_false,
    concat_non_null,
    to_string_or_default,
    pieces,
)

TRANSPOSON = "Transposon"
SIMPLE_REPEATS = "SimpleRepeats"
UNKNOWN = "Unknown"
ALL_REPEATS = "All_Repeats"
MATRIX_NAMES = (TRANSPOSON, SIMPLE_REPEATS, UNKNOWN, ALL_REPEATS)

# Repeat classes with a fixed class set, and the suffix left when a simple repeat's name is truncated.
UNKNOWN_CLASSES = ("Low_complexity", "Unknown")
SIMPLE_CLASSES = ("Satellite", "Simple_repeat")
TRUNCATED_REPEAT_NAME = ")n"


def marker_name() -> Column:
    """Build the marker name ``chrom_pos_alt_name_class``, using NA for null fields."""
    columns = ("chrom", "pos", "alt_allele", "repeat_name", "repeat_class")
    return F.concat_ws("_", *(to_string_or_default(column, "NA") for column in columns))


def parse_marker_repeat(marker: Column | str = "marker") -> dict[str, Column]:
    """Parse the repeat name and class from a marker name. The class may contain one underscore."""
    parts = pieces(marker, "_")
    return {
        "repeat_name": F.get(parts, 3),
        "repeat_class": concat_non_null(F.slice(parts, 5, 2), "_"),
    }


def class_set() -> Column:
    """Return an aggregate expression that assigns a class set to rows grouped by ``repeat_class``."""
    repeat_class = F.col("repeat_class")
    return (
        F.when(repeat_class.isin(*UNKNOWN_CLASSES), UNKNOWN)
        .when(repeat_class.isin(*SIMPLE_CLASSES), SIMPLE_REPEATS)
        .when(
            F.bool_or(null_as_false(F.col("repeat_name") != TRUNCATED_REPEAT_NAME)),
            TRANSPOSON,
        )
        .otherwise(SIMPLE_REPEATS)
    )


def explode_matrix_names() -> Column:
    """Explode each row into two: one for its ``class_set`` matrix and one for the all-repeats matrix."""
    return F.explode(F.array("class_set", F.lit(ALL_REPEATS)))
