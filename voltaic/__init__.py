"""voltaic: electric-vehicle fleet telemetry on Spark.

The library validates and ingests sensor readings (batch or stream), keeps the
user and vehicle registries current from tables of change requests, answers
"newest readings" reads for every vehicle at once, and trains, evaluates and
applies a battery-health regression model with MLlib.

Every operator is a plain function from DataFrames to a DataFrame; reading and
writing tables happens only in :mod:`voltaic.sources` and the job functions of
:mod:`voltaic.plans` and :mod:`voltaic.streaming`.
"""

__all__ = ["schemas", "session"]
