"""clickwatch: click-fraud detection on ad events with PySpark.

Clicks and displays arrive as JSON messages on two topics (or as a typed
archive).  The library decodes them, computes per-user measures over sliding
event-time windows (click-through rate, average and variance of the gaps
between clicks, average delay from a display to a click), flags users whose
measures cross thresholds, and writes the anomalies as text lines grouped by
detector and hour.  Every step is a DataFrame transformation, so the same code
runs on batch tables and on Structured Streaming.
"""

from clickwatch.config import DEFAULT_PROFILE, WIDE_PROFILE, Profile

__all__ = ["DEFAULT_PROFILE", "WIDE_PROFILE", "Profile"]
