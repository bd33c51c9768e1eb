"""Form strings (recent results such as ``WWDLW``) as five grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchday.config import FORM_LETTER_POINTS, FORM_SLOTS


def _slots() -> Column:
    return F.sequence(F.lit(1), F.lit(FORM_SLOTS))


def form_points(form: Column) -> Column:
    """Five points values: W 3, D 1, anything else (or padding) 0.

    Only the first five characters count, and case matters.
    """
    text = F.coalesce(form, F.lit(""))

    def score(i):
        letter = F.substring(text, i, 1)
        expr = F.lit(0)
        for ch, pts in reversed(list(FORM_LETTER_POINTS.items())):
            expr = F.when(letter == ch, F.lit(pts)).otherwise(expr)
        return expr

    return F.transform(_slots(), score)


def form_labels(form: Column) -> Column:
    """The first five characters unchanged, padded with ``-``."""
    text = F.coalesce(form, F.lit(""))
    return F.transform(
        _slots(),
        lambda i: F.when(i <= F.char_length(text), F.substring(text, i, 1)).otherwise(F.lit("-")),
    )


def result_letter(goals_for: Column, goals_against: Column) -> Column:
    """W, D or L from one team's side of a score."""
    return (
        F.when(goals_for > goals_against, F.lit("W"))
        .when(goals_for == goals_against, F.lit("D"))
        .otherwise(F.lit("L"))
    )
