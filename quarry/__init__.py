"""quarry: composable Spark jobs for usage metering, table profiling and
statistics, model building, linear algebra and text preparation.

Every public function takes and returns Spark DataFrames (or a SparkSession
and paths) so that the work runs on the cluster; only bounded results such
as d x d Gram matrices, k x k group tables and model weights reach the
Spark driver.
"""

__version__ = "0.1.0"
