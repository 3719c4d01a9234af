"""Risk model: derive risk scores, labels and objective weights from sea-surface temperature (SST)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, replace, when

from reefwright import defaults
from reefwright.functions.exact import (
    DECIMAL_PLACES,
    ColumnOrName,
    as_column,
    divide_half_even,
    from_fixed_point,
    to_fixed_point,
)

# Number of decimal places at which intermediate results are still exact before rounding.
_INTERMEDIATE_PLACES = 9


def _round_half_even(value: Column, places: int) -> Column:
    """Round half-even with decimal semantics, after removing floating-point error."""
    scaled = divide_half_even(
        to_fixed_point(value, _INTERMEDIATE_PLACES),
        10 ** (_INTERMEDIATE_PLACES - places),
    )
    return from_fixed_point(scaled, places)


def _linear_ramp(sst: Column, start: float, end: float) -> Column:
    """Interpolate linearly from 0 at ``start`` to 1 at ``end``, clamped to [0, 1]. Nulls propagate."""
    return (
        when(sst <= start, 0.0)
        .when(sst >= end, 1.0)
        .otherwise((sst - start) / (end - start))
    )


def bleaching_risk(sst: ColumnOrName) -> Column:
    """Compute bleaching risk from SST in Celsius: 0 at or below 29, 1 at or above 31, and linear in between."""
    return _round_half_even(
        _linear_ramp(as_column(sst), defaults.BLEACHING_SST, defaults.CRITICAL_SST),
        DECIMAL_PLACES,
    )


def risk_score(
    sst: ColumnOrName = "sst_celsius", bleaching: ColumnOrName = "bleaching_risk"
) -> Column:
    """Compute composite risk: 40% heat stress (27 to 31 Celsius), 60% reported bleaching risk; 0 if either is null."""
    heat_stress = _linear_ramp(
        as_column(sst), defaults.STRESS_ONSET_SST, defaults.CRITICAL_SST
    )
    score = defaults.SST_WEIGHT * heat_stress + defaults.BLEACHING_WEIGHT * as_column(
        bleaching
    )
    return coalesce(_round_half_even(score, DECIMAL_PLACES), lit(0.0))


def risk_label(score: ColumnOrName) -> Column:
    """Map a score to 'Critical', 'High Risk', 'Watch' or 'Normal'. Return null for a null score."""
    score = as_column(score)
    label = when(score.isNull(), lit(None).cast("string"))
    for name, min_score in defaults.RISK_LABELS:
        label = label.when(score >= min_score, name)
    return label.otherwise(defaults.NORMAL_LABEL)


def is_at_risk(score: ColumnOrName) -> Column:
    """Return whether a score is strictly above 0.02. Exactly 0.02 is labelled 'Watch' but is not at risk."""
    return as_column(score) > defaults.AT_RISK_THRESHOLD


def exceeds_bleaching_threshold(
    sst: ColumnOrName, threshold: float = defaults.BLEACHING_SST
) -> Column:
    """Return whether an SST is strictly above the bleaching threshold."""
    return as_column(sst) > threshold


def excess_heat(sst: ColumnOrName, threshold: float = defaults.BLEACHING_SST) -> Column:
    """Return the SST minus the bleaching threshold, in degrees; negative below the threshold."""
    return from_fixed_point(to_fixed_point(as_column(sst) - threshold))


def objective_weight(
    score: ColumnOrName, zero_risk_weight: float = defaults.ZERO_RISK_WEIGHT
) -> Column:
    """Return a zone's objective coefficient per km^2: its risk score if positive, otherwise ``zero_risk_weight``."""
    score = as_column(score)
    return when((score > 0) & ~isnan(score), score).otherwise(zero_risk_weight)


def to_celsius(value: ColumnOrName, unit: str = "K") -> Column:
    """Convert a temperature in kelvin ('K') or Celsius ('C') to Celsius, rounded half-even to two places."""
    unit_offsets = {"K": defaults.ZERO_CELSIUS_IN_KELVIN, "C": 0.0}
    if unit not in unit_offsets:
        raise ValueError(f"unit must be 'K' or 'C', not {unit!r}")
    return _round_half_even(as_column(value) - unit_offsets[unit], 2)


def estimate_sst_from_latitude(lat: ColumnOrName) -> Column:
    """Estimate SST from latitude alone, without rounding."""
    return defaults.EQUATOR_SST - defaults.COOLING_PER_DEGREE * F.abs(lat)


def baseline_sst(lat: ColumnOrName) -> Column:
    """Return the SST to impute after a failed fetch: the latitude-based estimate, rounded half-even to two places."""
    return _round_half_even(estimate_sst_from_latitude(lat), 2)


def short_name(name: ColumnOrName) -> Column:
    """Abbreviate a zone name to fit a chart axis."""
    name = as_column(name)
    for phrase, abbreviation in defaults.ABBREVIATIONS.items():
        name = replace(name, lit(phrase), lit(abbreviation))
    return name
