"""DataFrame operators: refine, metrics, anomalies, forest, cases, governance, detectors, settlement."""
