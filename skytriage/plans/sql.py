"""All reference SQL constants by query name (DuckDB dialect)."""

from .models_sql import ALL as _MODELS
from .operations_sql import ALL as _OPERATIONS
from .reviews_sql import ALL as _REVIEWS
from .tickets_sql import ALL as _TICKETS

ALL: dict[str, str] = {**_REVIEWS, **_TICKETS, **_MODELS, **_OPERATIONS}
