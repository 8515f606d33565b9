"""Column expressions shared by the operators: exact rates, labels, time parts, draws."""

from paysift.functions.rates import (
    failed_flag, is_settled, normalized_status, pct, ratio, sum_if,
)
from paysift.functions.labels import device_label, inr_label
from paysift.functions.timeparts import (
    epoch_seconds_ntz, hour_of_day, month_start, weekday_name,
)
from paysift.functions.draws import standard_normal, uniform, weighted_index
