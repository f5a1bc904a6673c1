"""Array expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, size, struct, zip_with


def adjacent_pairs(values: Column) -> Column:
    """Return each pair of consecutive elements as an (``earlier``, ``later``) struct."""
    num_pairs = greatest(size(values) - 1, lit(0))
    return zip_with(
        F.slice(values, 1, num_pairs),
        F.slice(values, 2, num_pairs),
        lambda earlier, later: struct(earlier.alias("earlier"), later.alias("later")),
    )
