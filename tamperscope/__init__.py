"""tamperscope: integrity monitoring for transaction tables and streams on Spark.

The package decodes and validates transaction records, computes per-window
integrity indicators (z-score outliers, anomaly rate, drift against recent
history, volume), flags windows that look tampered with, injects labelled,
reproducible faults so detectors can be tested, and answers monitoring
queries over the stored KPI, progress, latency and gauge tables.

Layout:
    functions/  column expressions shared by the operators
    sources/    table readers, the JSON message codec and idempotent sinks
    operators/  DataFrame -> DataFrame building blocks
    plans/      complete jobs that read a folder of tables and return a result
    streaming/  Structured Streaming jobs built from the same operators
"""

__version__ = "0.1.0"
