"""pathcast: workload analytics and text classification as Spark DataFrame jobs.

Two bodies of data work live here:

* a multinomial word model (add-one smoothing) trained from a labelled corpus and
  used to classify texts, and
* a JSON-path workload pipeline: mine a warehouse job log for
  ``get_json_object`` calls, profile how often every JSON path is read per day,
  turn the counts into gap-free daily series for a forecaster, and score the
  forecaster's "worth caching" predictions.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own expressions, so Catalyst prunes columns, pushes filters into the Parquet
scan and keeps the work inside whole-stage code generation.
"""

KEY = ("project_name", "table_name", "col_name", "json_path")

__all__ = ["KEY"]
