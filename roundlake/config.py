"""Analysis settings shared by the jobs.

The focus team, its alias rules, the map and landmark of interest and the
results site's base address are parameters; each job accepts an
``AnalysisSettings`` and falls back to ``DEFAULT_SETTINGS``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    from roundlake.sources.lakehouse import Lakehouse


@dataclass(frozen=True)
class AliasRule:
    """One team-name rule: ``kind`` is ``"contains"`` or ``"equals"``.

    ``patterns`` are compared case-sensitively with the raw (untrimmed) name;
    the first rule that matches maps the name to ``canonical``.
    """

    kind: str
    patterns: tuple[str, ...]
    canonical: str


# Alias rules for the teams seen in the match data, tested in this order.
DEFAULT_ALIASES: tuple[AliasRule, ...] = (
    AliasRule("contains", ("ONYX",), "ONYX"),
    AliasRule("contains", ("Vortex",), "VTX"),
    AliasRule("equals", ("kraken-", "kraken gaming"), "KRK"),
)


@dataclass(frozen=True)
class AnalysisSettings:
    focus_team: str = "ONYX"
    focus_map: str = "de_harbor"
    focus_landmark: str = "LONG ROW"
    aliases: tuple[AliasRule, ...] = field(default=DEFAULT_ALIASES)
    site_base: str = "https://stats.example.test"
    # Share of training rows held out for testing, and the split seed.
    test_share: float = 0.25
    split_seed: int = 0
    # Threshold below which a scored kill counts as a low win chance.
    low_chance_threshold: float = 0.7
    # Where the cleaned kills are stored (see plans.gold); without it, jobs clean the raw documents.
    lake: Lakehouse | None = None


DEFAULT_SETTINGS = AnalysisSettings()
