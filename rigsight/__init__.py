"""rigsight: fault detection on run-to-failure vibration data, as Spark DataFrame jobs.

Raw snapshot files and gateway summaries are turned into clean per-channel
series, statistical and spectral features, detector scores and alarms.  Every
operator takes and returns DataFrames keyed by run, so one call handles a
single test rig or a whole fleet.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
