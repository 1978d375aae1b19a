"""Thresholds and constants shared across jobs."""

# CPU utilization (%): a machine is underused below the first and saturated at or above the second.
UNDERUSED_CPU = 60.0
SATURATED_CPU = 90.0

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

HOURS_PER_MONTH = 730
HOURS_PER_YEAR = 8_760
