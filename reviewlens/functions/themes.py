"""Keyword theme rules and theme-list helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.text import WS, evaluate_once

# Theme rules in output order: a review gets every theme one of whose keywords
# is a substring of its lower-cased text (word edges are ignored on purpose).
THEME_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Account Access Issues", ("login", "fingerprint", "password", "otp", "access", "username")),
    ("Transaction Performance", ("slow", "transfer", "fast", "loading", "takes time", "delay", "transaction")),
    ("User Interface & Experience", ("ui", "interface", "design", "easy", "confusing", "complicated")),
    ("Reliability & Bugs", ("crash", "bug", "error", "reliable", "stable", "not working")),
    ("Customer Support", ("support", "customer care", "help", "call center")),
)
DEFAULT_THEME = "General/Other"
THEME_SEPARATOR = ", "
# Splits a stored theme list: a comma plus the whitespace after it.
THEME_SPLIT = f",[{WS}]*"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_any(text: Column, keywords: Sequence[str]) -> Column:
    """True when any keyword is a substring of the text (null text -> false)."""
    cond = None
    for k in keywords:
        hit = text.contains(k)
        cond = hit if cond is None else (cond | hit)
    return F.coalesce(cond, F.lit(False)) if cond is not None else F.lit(False)


def theme_array(text: Column | str, rules=THEME_RULES) -> Column:
    """Themes mentioned by the text, in rule order (empty when none)."""
    return evaluate_once(F.lower(_col(text)), lambda low: F.array_compact(
        F.array(*[F.when(contains_any(low, kws), F.lit(name)) for name, kws in rules])))


def tag_themes(text: Column | str, rules=THEME_RULES, default: str = DEFAULT_THEME) -> Column:
    """Themes joined by ', ', or the default theme when none matches or text is null."""
    return evaluate_once(theme_array(text, rules), lambda themes: F.when(
        F.size(themes) > 0, F.array_join(themes, THEME_SEPARATOR)).otherwise(F.lit(default)))


def split_themes(theme_list: Column | str) -> Column:
    """The pieces of a stored theme list, kept exactly (empty pieces stay)."""
    return F.split(_col(theme_list), THEME_SPLIT, -1)


def is_multi_theme(theme_list: Column | str) -> Column:
    """Two or more themes: the list contains a comma. Null is false."""
    return F.coalesce(_col(theme_list).contains(","), F.lit(False))
