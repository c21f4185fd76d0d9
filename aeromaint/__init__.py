"""Aircraft predictive maintenance on Spark.

Builds a labelled aircraft-day feature matrix from per-flight sensor files,
a utilization table and a maintenance log; trains and validates a decision
tree that predicts unscheduled maintenance within the next seven days; and
answers scoring requests for any number of aircraft-days with the saved
model.  Every step is a function from DataFrames to DataFrames.
"""

__all__ = ["schema"]
