"""riskloom: card-fraud analytics as Spark DataFrame jobs.

The package validates and loads labelled card transactions, derives amount,
time and velocity features, profiles where fraud concentrates, trains and
compares classifiers on heavily imbalanced classes, scores transactions in
bulk and turns model scores into threshold, cost and review-queue reports.

Layout:
    functions/  column expressions shared by every job (tiers, clocks, rounding)
    sources/    readers, validation, sinks and the scoring-service log
    operators/  DataFrame -> DataFrame operators (features, patterns, evaluation, ...)
    plans/      runnable jobs that bind operators to a table folder
    streaming/  Structured Streaming versions of the ingest and monitoring jobs
"""

__version__ = "0.1.0"
