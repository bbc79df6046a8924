"""Order lines that are unlike other lines of their product, for a closer look.

Each measure of a line is compared with the median of its product's lines, in
units of their usual spread. Medians and quartiles hardly move when some lines are
odd, and are found by mergeable summaries, so a product that
makes up a third of all lines is combined before it is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Each measure with the least spread that counts, so that small differences between nearly equal lines aren't odd.
#: Quantities and prices are compared by their logarithms, so by how many times larger or smaller they are.
MEASURES = {
    "order_quantity": (F.log1p, 0.2),
    "product_price": (F.log1p, 0.05),
    "discount_rate": (lambda c: c, 0.02),
    "profit_ratio": (lambda c: c, 0.05),
}
#: Quartiles lie this far apart in a normal distribution with a spread of one.
_QUARTILES = 1.349


def order_anomaly_scores(order_dim: DataFrame, enough: int = 20) -> DataFrame:
    """Every order line with its ``score`` and the measure that adds most to it, in ``reason``.

    The score is the length of the vector of all differences; a usual line scores about 2.
    Products with fewer than ``enough`` lines can't tell what is usual: their lines are compared with those of all
    products, except for the price. A missing measure adds nothing, and a line that differs in nothing has no reason.
    """
    values = {m: scale(F.col(m).cast("double")) for m, (scale, _) in MEASURES.items()}
    quartiles = [F.percentile_approx(v, F.array(*map(F.lit, (0.25, 0.5, 0.75))), 1000).alias("_" + m) for m, v in values.items()]
    everywhere = order_dim.agg(*quartiles).first()
    products = order_dim.groupBy(F.col("order_product_id").alias("_product")).agg(F.count("*").alias("_lines"), *quartiles)
    known = F.col("_lines") >= enough

    def difference(m: str):
        least = MEASURES[m][1]
        own, usual = F.col("_" + m), everywhere["_" + m]
        shared = F.lit(None) if m == "product_price" or usual is None else F.array(*map(F.lit, usual))
        q = F.when(known, own).otherwise(shared.cast("array<double>"))
        return F.coalesce((values[m] - q[1]) / F.greatest((q[2] - q[0]) / _QUARTILES, F.lit(least)), F.lit(0.0))

    scored = order_dim.join(products, F.col("order_product_id").eqNullSafe(F.col("_product")), "left")
    scored = scored.select(*order_dim.columns, *[difference(m).alias("_d_" + m) for m in MEASURES])
    sizes = {m: F.abs("_d_" + m) for m in MEASURES}
    most = F.greatest(*sizes.values())
    reason = reduce(lambda found, m: found.when(sizes[m] == most, m), MEASURES, F.when(most == 0, None))
    return scored.select(*order_dim.columns, F.sqrt(sum(s * s for s in sizes.values())).alias("score"), reason.alias("reason"))
