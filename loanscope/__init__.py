"""loanscope: Spark-native loan-default scoring and champion/challenger evaluation.

Every step is a function from DataFrames to DataFrames (``operators``), built on
column expressions (``functions``), fed by readers and writers (``sources``),
composed into daily jobs (``plans``) and continuous jobs (``streaming``).
"""

__version__ = "0.1.0"
