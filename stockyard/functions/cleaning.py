"""Column rules used to clean raw rows into dimension rows.

Every rule is a ``Column -> Column`` function built from Spark's native
expressions, so it runs inside whole-stage code generation with no Python
in the data path. Labels and thresholds are parameters whose defaults are
the warehouse's conventions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Shape of a ship date: month and day of one or two digits, two-digit year.
SHIP_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"
SHIP_DATE_PATTERN = "M/d/yy"

# Value category of a customer segment, matched exactly.
SEGMENT_CATEGORIES = {"Corporate": "High Value", "Consumer": "Regular Value"}
OTHER_SEGMENT_CATEGORY = "Low Value"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_id(c: ColumnOrName, width: int = 10) -> Column:
    """Decimal text of an id, left-padded with '0' to ``width`` characters.

    Longer text is cut to its first ``width`` characters, so ids longer than
    the width can collide; the cast report counts them.
    """
    return F.lpad(_col(c).cast("string"), width, "0")


def sentence_case(c: ColumnOrName) -> Column:
    """First character upper-cased, the rest lower-cased; nothing trimmed.

    NULL stays NULL and the empty string stays empty. Upper-casing may turn
    one character into several (``'ß'`` gives ``'SS'``); they are kept.
    """
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2**31 - 1)))


def parse_ship_date(c: ColumnOrName, pattern: str = SHIP_DATE_PATTERN) -> Column:
    """Parse ``M/d/yy`` text into a date, NULL when it does not fit.

    The whole text must have the shape month/day/two-digit year, and name a
    real day; the two digits are years 2000 to 2099. Anything else, such as
    surrounding spaces, four-digit years, times or ISO text, gives NULL.
    """
    c = _col(c)
    return F.when(c.rlike(SHIP_DATE_SHAPE), F.try_to_date(c, pattern))


def with_default(c: ColumnOrName, value, data_type: str) -> Column:
    """Replace NULL by ``value``, keeping the column's type."""
    return F.coalesce(_col(c), F.lit(value)).cast(data_type)


def customer_category(segment: ColumnOrName) -> Column:
    """Value category of the raw segment; anything unlisted, NULL included, is the default."""
    segment = _col(segment)
    expr = None
    for label, category in SEGMENT_CATEGORIES.items():
        expr = (F if expr is None else expr).when(segment == label, category)
    return expr.otherwise(OTHER_SEGMENT_CATEGORY)


def product_priority(
    department: ColumnOrName,
    high_department: str = "Electronics",
    high: str = "High Priority",
    regular: str = "Regular Priority",
) -> Column:
    """Priority of a product from its department name, matched exactly."""
    return F.when(_col(department) == high_department, high).otherwise(regular)


def is_late(risk: ColumnOrName) -> Column:
    """True exactly when the raw late-delivery risk is 1; never NULL."""
    return _col(risk).eqNullSafe(F.lit(1))


def delivery_category(days: ColumnOrName, fast_max: int = 2, standard_max: int = 5) -> Column:
    """Speed band of a delivery: Fast, Standard, or Slow (NULL days included)."""
    days = _col(days)
    return (
        F.when(days <= fast_max, "Fast")
        .when(days.between(fast_max + 1, standard_max), "Standard")
        .otherwise("Slow")
    )


def shipping_mode(mode: ColumnOrName, unknown: str = "Unknown") -> Column:
    """Sentence-cased shipping mode, ``unknown`` for NULL."""
    return F.coalesce(sentence_case(mode), F.lit(unknown))


def order_size(quantity: ColumnOrName, large_min: int = 10, medium_min: int = 5) -> Column:
    """Size band of a fact row from its summed quantity."""
    quantity = _col(quantity)
    return (
        F.when(quantity >= large_min, "Large Order")
        .when(quantity.between(medium_min, large_min - 1), "Medium Order")
        .otherwise("Small Order")
    )


def utc_date(ts: ColumnOrName) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))
