"""Loan-default modelling on Spark: applicant features, model training, evaluation and scoring."""

__version__ = "0.1.0"
