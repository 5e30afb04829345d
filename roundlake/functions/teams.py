"""Team-name canonicalisation, round winners and side flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roundlake.config import AliasRule, DEFAULT_ALIASES
from roundlake.functions.text import blank_to_null


def canonical_team(col: Column | str, rules: tuple[AliasRule, ...] = DEFAULT_ALIASES) -> Column:
    """Map a raw team name to its canonical name.

    Rules are tested in order on the raw text (case-sensitive); the first
    match wins, otherwise the name is kept.  The result is then stripped of
    white space and an empty result becomes NULL, so ``" kraken-"`` stays
    ``"kraken-"`` because the exact-match rule saw the leading space.
    """
    col = F.col(col) if isinstance(col, str) else col
    expr = None
    for rule in rules:
        if rule.kind == "contains":
            cond = None
            for pattern in rule.patterns:
                c = col.contains(pattern)
                cond = c if cond is None else (cond | c)
        elif rule.kind == "equals":
            cond = col.isin(*rule.patterns)
        else:
            raise ValueError(f"unknown alias rule kind {rule.kind!r}")
        expr = F.when(cond, F.lit(rule.canonical)) if expr is None else expr.when(cond, F.lit(rule.canonical))
    mapped = col if expr is None else expr.otherwise(col)
    return blank_to_null(mapped)


def is_ct(col: Column | str) -> Column:
    """1 when the side is exactly ``CT``, else 0 (NULL included)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col == F.lit("CT"), F.lit(1)).otherwise(F.lit(0))


def round_winner_team(winner_side: Column | str, team_ct: Column | str, team_t: Column | str) -> Column:
    """The CT team when the winning side is exactly ``CT``, otherwise the T team."""
    ws = F.col(winner_side) if isinstance(winner_side, str) else winner_side
    ct = F.col(team_ct) if isinstance(team_ct, str) else team_ct
    t = F.col(team_t) if isinstance(team_t, str) else team_t
    return F.when(ws == F.lit("CT"), ct).otherwise(t)


def is_focus(team: Column, focus_team: str, rules: tuple[AliasRule, ...] = DEFAULT_ALIASES) -> Column:
    """1 when the team's canonical name equals the focus team, else 0 (NULL gives 0)."""
    return F.coalesce((canonical_team(team, rules) == F.lit(focus_team)).cast("int"), F.lit(0))


def has_value(col: Column | str) -> Column:
    """0 for NULL, 1 otherwise (an empty string counts as a value)."""
    col = F.col(col) if isinstance(col, str) else col
    return col.isNotNull().cast("int")
