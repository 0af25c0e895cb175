"""Physical indicators of wear and overload, each derived from a single reading."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from millwright.functions.numeric import all_finite

# Nominal low-voltage supply levels. Each reading is matched to the nearest one.
SUPPLY_VOLTAGES = (120, 230, 400, 690)

# Sentinel values that the plant's sensors report when they fail.
ERROR_CODES = {
    "temperature_c": (-127, 850),
    "ambient_temperature_c": (-127, 850),
    "voltage_v": (0,),
}

_NEAREST_SUPPLY = "CASE {} ELSE {} END".format(
    " ".join(
        f"WHEN voltage_v < {(low + high) // 2} THEN {low}"
        for low, high in pairwise(SUPPLY_VOLTAGES)
    ),
    SUPPLY_VOLTAGES[-1],
)


@dataclass(frozen=True)
class Signals:
    """SQL expressions for the signals, given the sensor ``error_codes`` for each field.

    A signal is null only if its measurement is missing, non-finite or an error code, so a sensor failure
    is not mistaken for an equipment fault. All other values are kept, however extreme. Signals are
    log-compressed beyond their usual range, so a few outliers cannot dominate a fit.
    """

    error_codes: Mapping[str, Sequence[float]] = field(default_factory=ERROR_CODES.copy)

    @property
    def temperature_rise(self) -> str:
        return _log_compress(
            f"({self._measured('temperature_c')} - {self._measured('ambient_temperature_c')})",
            usual=100,
        )

    @property
    def current(self) -> str:
        return _log_compress(f"abs({self._measured('current_a')})", usual=50)

    @property
    def log_vibration(self) -> str:
        return f"log1p(abs({self._measured('vibration_ms2')}))"

    @property
    def voltage_sag_pct(self) -> str:
        return _log_compress(
            f"(100 * (1 - {self._measured('voltage_v')} / {_NEAREST_SUPPLY}))", usual=25
        )

    def _measured(self, column: str) -> str:
        validity_checks = [
            all_finite(column),
            *(f"{column} != {code}" for code in self.error_codes.get(column, ())),
        ]
        return f"IF({' AND '.join(validity_checks)}, double({column}), NULL)"


def _log_compress(expr: str, usual: float) -> str:
    """Return SQL that is linear up to a magnitude of ``usual`` and logarithmic beyond it, with a continuous slope."""
    return f"IF(abs({expr}) <= {usual}, {expr}, signum({expr}) * {usual} * (1 + ln(abs({expr}) / {usual})))"
