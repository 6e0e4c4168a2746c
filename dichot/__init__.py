"""dichot: binary classifiers and their data work as Spark DataFrame jobs.

The package trains, applies and compares two classifiers on large tables:
a Gaussian classifier with one shared covariance matrix, and L2-penalised
logistic regression fitted by Newton's method, full-batch gradient steps or
mini-batch gradient steps. Around the fits it offers the table work they
need: cleaning and deduplicating delivered rows, merging label deliveries,
exact and repeatable splits, class statistics, batch scoring, learning
curves, solver comparisons and streaming versions of the ingest jobs.

Every pass over the data runs on Spark. Only model-sized summaries (weights,
gradients, d x d matrices) ever reach the Spark driver.
"""

__version__ = "0.1.0"
