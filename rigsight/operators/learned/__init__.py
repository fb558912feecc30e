"""Learned detectors: recurrent reconstruction, variational and forecasting models fitted as Spark jobs."""
