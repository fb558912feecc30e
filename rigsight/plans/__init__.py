"""End-to-end jobs that chain the operators: stores, detector reports and model reports."""
