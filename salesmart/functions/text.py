"""Text cleaning rules.

* ``trimmed`` removes leading and trailing U+0020 spaces only; tabs and line breaks
  stay, as do inner spaces. Spark's ``trim`` has exactly that behaviour.
* ``lowered`` is ``trimmed`` then a Unicode lower-case.
* ``titled`` is ``lowered`` with the first letter of the string and every letter after
  a space upper-cased. Apostrophes and hyphens do not start a word, so
  ``o'neil-town`` becomes ``O'neil-town``. Spark's ``initcap`` splits on spaces only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    return F.trim(_col(c))


def lowered(c: Column | str) -> Column:
    return F.lower(F.trim(_col(c)))


def titled(c: Column | str) -> Column:
    return F.initcap(F.lower(F.trim(_col(c))))
