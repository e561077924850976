"""Behavioural features and account risk scoring on Apache Spark.

Reads profiles, labels, operation logs and transaction logs, and produces one wide feature row and a risk
probability per user. See :mod:`riskloom.plans` for end-to-end jobs, or
:mod:`riskloom.operators` to compose your own.
"""

__version__ = "0.2.0"
