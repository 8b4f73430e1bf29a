"""Labels for the aggregation levels of a rollup or cube."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def grain(both_label: str, first_label: str, second_label: str | None = None) -> Column:
    """Build the `grain` column that labels each row of a two-column rollup or cube by its grouping set.

    This distinguishes subtotals from groups with a null key. The grand total is labelled `all`.
    """
    return F.get(
        F.lit([both_label, first_label, second_label, "all"]),
        F.grouping_id().cast("int"),
    ).alias("grain")
