"""Public reference data for a marketplace in Brazil: state regions and national holidays."""

from __future__ import annotations

import datetime
from collections.abc import Iterable

import pandas as pd

# The 27 federative units by macro-region.
STATES_BY_REGION = {
    "Centro-Oeste": ("DF", "GO", "MS", "MT"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Norte": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
}
# Fixed-date national holidays in effect until 2023, keyed by (month, day).
FIXED_HOLIDAYS = {
    (1, 1): "Confraternização Universal",
    (4, 21): "Tiradentes",
    (5, 1): "Dia do Trabalhador",
    (9, 7): "Independência do Brasil",
    (10, 12): "Nossa Senhora Aparecida",
    (11, 2): "Finados",
    (11, 15): "Proclamação da República",
    (12, 25): "Natal",
}
GOOD_FRIDAY = "Sexta-feira Santa"


def state_regions() -> list[tuple[str, int, str]]:
    """Return the ``state_regions`` rows, with IDs assigned in alphabetical order of state."""
    regions = {
        state: region for region, states in STATES_BY_REGION.items() for state in states
    }
    return [
        (state, region_id, regions[state])
        for region_id, state in enumerate(sorted(regions), 1)
    ]


def public_holidays(years: Iterable[int]) -> list[tuple[datetime.date, str]]:
    """Return the ``public_holidays`` rows for ``years``, one per date even if holidays coincide."""
    holidays = {}
    for year in years:
        easter = (pd.Timestamp(year, 1, 1) + pd.offsets.Easter()).date()
        holidays[easter - datetime.timedelta(days=2)] = GOOD_FRIDAY
        holidays.update(
            {datetime.date(year, *day): name for day, name in FIXED_HOLIDAYS.items()}
        )
    return sorted(holidays.items())
