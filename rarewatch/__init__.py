"""rarewatch: rare-event (card-fraud) analytics on Spark DataFrames.

Profiling, feature preparation, stratified splitting and resampling,
learners and anomaly detectors, threshold selection by F1 or business
cost, scoring and explanation with stored tree models, and streaming
monitoring - each expressed as Spark DataFrame, MLlib or Structured
Streaming work so that it scales with the tables it reads.
"""

__all__ = ["columns", "session"]
