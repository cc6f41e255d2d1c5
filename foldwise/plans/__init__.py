"""Prebuilt jobs for the passenger tables.

Each job takes a SparkSession and the input data directory, and returns its main result. Jobs that write
tables, reports or models also accept ``out_dir``, which defaults to a new subdirectory of the session's
shared directory. ``sql/`` contains plain SQL equivalents for many results, and the tests compare the two.
"""

# Modules that define jobs, in typical workflow order.
JOB_MODULES = (
    "ingestion",
    "cleaning",
    "profiling",
    "imputation",
    "transforms",
    "features",
    "resampling",
    "fitting",
    "holdout",
    "tuning",
    "selection",
    "wide",
    "evaluation",
    "blending",
    "submissions",
    "stacks",
    "ensembles",
    "runs",
    "streams",
)
