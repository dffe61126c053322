"""The low-rating speed complaint predicate used by the report tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.functions.themes import contains_any

# Words that mark a speed or transfer complaint (matched as substrings, any case).
COMPLAINT_KEYWORDS = ("slow", "loading", "transfer", "takes time", "delay")
MAX_COMPLAINT_RATING = 3


def is_complaint(text: Column | str, rating: Column | str,
                 keywords=COMPLAINT_KEYWORDS, max_rating: int = MAX_COMPLAINT_RATING) -> Column:
    """Rating <= max_rating and the text mentions a keyword; nulls give false."""
    t = F.col(text) if isinstance(text, str) else text
    r = F.col(rating) if isinstance(rating, str) else rating
    return F.coalesce(r <= max_rating, F.lit(False)) & contains_any(F.lower(t), keywords)
