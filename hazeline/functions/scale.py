"""Air-quality index (AQI) range checks, categories and conversion from concentrations."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline import rules
from hazeline.functions.columns import ColumnOrName, as_column, first_matching_label

# Sub-index breakpoints and the corresponding concentrations in micrograms per cubic metre.
INDEX_BREAKPOINTS = (0, 50, 100, 200, 300, 400, 500)
PM25_BREAKPOINTS = (0, 30, 60, 90, 120, 250, 380)
PM10_BREAKPOINTS = (0, 50, 100, 250, 350, 430, 510)


def is_valid_sub_index(index: ColumnOrName) -> Column:
    """Check whether a value is within the valid sub-index range."""
    return as_column(index).between(rules.INDEX_MIN, rules.INDEX_MAX)


def clamp_to_scale(index: ColumnOrName) -> Column:
    """Clamp a non-null value to the valid sub-index range."""
    return F.least(
        F.greatest(index, F.lit(rules.INDEX_MIN)), F.lit(rules.INDEX_MAX)
    ).cast("double")


def category(index: ColumnOrName) -> Column:
    """Return the AQI category of an unrounded sub-index, or null for null input."""
    index = as_column(index)
    cases = [
        (index <= upper_bound, name)
        for name, upper_bound in rules.CATEGORY_CEILINGS.items()
    ]
    return first_matching_label([*cases, (index.isNotNull(), rules.TOP_CATEGORY)])


def sub_index(concentration: ColumnOrName, breakpoints: Sequence[int]) -> Column:
    """A concentration as a sub-index: linear between breakpoints, the top of the scale beyond."""
    concentration = as_column(concentration)
    result = F.when(concentration > breakpoints[-1], float(rules.INDEX_MAX))
    for (low, high), (index_low, index_high) in zip(
        pairwise(breakpoints), pairwise(INDEX_BREAKPOINTS)
    ):
        interpolated = index_low + (concentration - low) * (index_high - index_low) / (
            high - low
        )
        result = result.when(concentration <= high, interpolated)
    return result
