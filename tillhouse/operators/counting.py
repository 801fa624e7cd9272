"""Count rows with observed metrics, to avoid computing a DataFrame once for the count and again for the write."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count


class RowCounter:
    """Row counter for a DataFrame. Run an action on `frame` instead of the original, then call `rows()`."""

    def __init__(self, df: DataFrame):
        self._source = df
        self._observation = Observation()
        self.frame = df.observe(self._observation, count("*").alias("rows"))

    def rows(self) -> int:
        try:
            return self._observation.get["rows"]
        except Py4JJavaError:
            # Spark reports no metrics for a pruned plan branch, such as one side of a join with an empty table.
            return self._source.count()
