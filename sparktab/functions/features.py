"""Row-level feature expressions for match lines.

All are plain column expressions, so they stay inside whole-stage code
generation and Catalyst folds the shared sub-expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparktab.operators.dedupe import normalised_result

# Kick-off time buckets: text below the first cut is morning, below the second afternoon.
TIME_CUTS = ("12:00", "18:00")

# Paired home/away statistics and the name used for their totals and shares.
STAT_PAIRS = [
    ("shots", "HS", "AS"),
    ("shots_on_target", "HST", "AST"),
    ("fouls", "HF", "AF"),
    ("corners", "HC", "AC"),
    ("yellow_cards", "HY", "AY"),
    ("red_cards", "HR", "AR"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_of_day(col: Column | str, cuts: tuple[str, str] = TIME_CUTS) -> Column:
    """Morning / Afternoon / Evening by text comparison; NULL is Unknown.

    Comparison is by code point without padding, so ``9:30`` sorts after
    ``18:00`` and is Evening; input is expected to be zero-padded.
    """
    c = _col(col)
    return (F.when(c.isNull(), F.lit("Unknown"))
            .when(c < F.lit(cuts[0]), F.lit("Morning"))
            .when(c < F.lit(cuts[1]), F.lit("Afternoon"))
            .otherwise(F.lit("Evening")))


def pair_total(home: Column | str, away: Column | str) -> Column:
    """Home + away; NULL when either is NULL."""
    return _col(home) + _col(away)


def pair_gap(home: Column | str, away: Column | str) -> Column:
    """Absolute difference |home - away|."""
    return F.abs(_col(home) - _col(away))


def pair_share(home: Column | str, away: Column | str) -> Column:
    """home / (home + away) with a zero total replaced by 1 (so 0-0 gives 0.0)."""
    total = _col(home) + _col(away)
    denom = F.when(total == 0, F.lit(1)).otherwise(total)
    return _col(home).cast("double") / denom.cast("double")


def value_flag(col: Column | str, value: str) -> Column:
    """1 when the column equals ``value`` (NULL-safe), else 0."""
    return _col(col).eqNullSafe(F.lit(value)).cast("int")


def changed_flag(a: Column | str, b: Column | str) -> Column:
    """1 when the two values differ or either is NULL, else 0."""
    return F.coalesce(_col(a) != _col(b), F.lit(True)).cast("int")


def outcome_columns(ft_home: str = "FTHG", ft_away: str = "FTAG", ft_result: str = "FTR",
                    ht_result: str = "HTR") -> dict[str, Column]:
    """Goal total, absolute gap, result flags and the result-changed flag."""
    ftr = normalised_result(ft_result)
    htr = normalised_result(ht_result)
    return {
        "total_goals": pair_total(ft_home, ft_away),
        "goal_difference": pair_gap(ft_home, ft_away),
        "home_win": value_flag(ftr, "H"),
        "away_win": value_flag(ftr, "A"),
        "draw": value_flag(ftr, "D"),
        "result_changed": changed_flag(ftr, htr),
    }


def totals_and_shares(pairs=STAT_PAIRS) -> dict[str, Column]:
    """``total_<name>`` and ``home_share_<name>`` for each statistic pair."""
    out: dict[str, Column] = {}
    for name, h, a in pairs:
        out[f"total_{name}"] = pair_total(h, a)
        out[f"home_share_{name}"] = pair_share(h, a)
    return out


def season_start_year(col: Column | str, pivot: int = 25) -> Column:
    """Start year of a ``yy-yy`` or ``yyyy-yy`` season label.

    The text before the first hyphen is trimmed; two digits map to 19xx
    above the pivot and 20xx otherwise, four digits are taken as they are,
    anything else is NULL.
    """
    head = F.trim(F.substring_index(_col(col), "-", 1))
    v = head.try_cast("int")
    return (F.when(head.rlike("^[0-9]{2}$"), v + F.when(v > pivot, 1900).otherwise(2000))
            .when(head.rlike("^[0-9]{4}$"), v))


def map_values(col: Column | str, mapping: Mapping[str, str | None], default: str) -> Column:
    """Look a value up in a fixed dictionary, with ``default`` for misses and NULLs."""
    items = [x for k, v in mapping.items() if v is not None for x in (F.lit(k), F.lit(v))]
    if not items:
        return F.lit(default)
    return F.coalesce(F.try_element_at(F.create_map(*items), _col(col)), F.lit(default))
