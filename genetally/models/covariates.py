"""Sample traits encoded as numeric regression covariates."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, lit, zeroifnull

_TYPICAL_AGE_YEARS = 55

# Minimum and maximum ages, in years, accepted without clipping.
PLAUSIBLE_AGE_RANGE = (0, 115)


def age_in_decades() -> Column:
    """Return age in decades, centred on the typical participant age, or null if age is missing."""
    return (col("age_years").cast("double") - _TYPICAL_AGE_YEARS) / 10


def impute_and_clip_age(age_range: tuple[float, float] = PLAUSIBLE_AGE_RANGE) -> Column:
    """Return `age_in_decades`, imputing missing values with the typical age.

    Ages are clipped to `age_range` so that a data entry error cannot dominate a fit.
    """
    return clip(
        zeroifnull(age_in_decades()),
        *((years - _TYPICAL_AGE_YEARS) / 10 for years in age_range)
    )


def has_sex(code: str) -> Column:
    return col("sex").eqNullSafe(code).cast("double")


def clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
