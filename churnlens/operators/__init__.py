"""DataFrame operators: windows, detectors, reports, table mutations, retrieval,
dead letters, archiving and model inference."""
