"""Table-level operators: events, measures, detectors and reports."""
