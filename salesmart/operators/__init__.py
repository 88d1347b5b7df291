"""DataFrame-to-DataFrame operators; each composes with ``df.transform``."""

from salesmart.operators.asof import join_as_of
from salesmart.operators.dates import date_bounds, date_spine
from salesmart.operators.filters import keep_positive
from salesmart.operators.graph import connected_components
from salesmart.operators.lookup import lookup, lookup_date
from salesmart.operators.rank import global_position
from salesmart.operators.skew import hot_keys
from salesmart.operators.versions import history, latest, survivors, tie_columns, tie_order

__all__ = [
    "connected_components", "date_bounds", "date_spine", "global_position", "history", "hot_keys", "join_as_of", "keep_positive",
    "latest", "lookup", "lookup_date", "survivors", "tie_columns", "tie_order",
]
