"""Classical outlier detectors over per-snapshot vectors.

Each detector is fitted with Spark aggregates (or MLlib) on a training run and
scores runs with column expressions or Arrow-batched numpy, so only model-sized
parameters ever reach the driver.  A higher score is always more anomalous.
"""
