"""Statistics over short arrays, such as a window of recent days."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_median(values: Column | str) -> Column:
    """Return the median as a double, or null for an empty array.

    For an even-length array, the two middle values are averaged.
    """
    sorted_values = F.sort_array(values)
    size = F.size(values)
    lower_index = F.shiftright(size - 1, 1)
    upper_index = F.shiftright(size, 1)
    return (F.get(sorted_values, lower_index) + F.get(sorted_values, upper_index)) / 2
