"""Column expressions: cleaning, casts, hash keys and calendar attributes."""

from salesmart.functions.calendar import date_key, with_calendar
from salesmart.functions.keys import surrogate_key
from salesmart.functions.text import lowered, titled, trimmed
from salesmart.functions.types import as_int, as_money, as_timestamp, line_amount

__all__ = [
    "as_int", "as_money", "as_timestamp", "date_key", "line_amount", "lowered",
    "surrogate_key", "titled", "trimmed", "with_calendar",
]
