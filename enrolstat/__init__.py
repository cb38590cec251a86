"""Spark reports over identity-card enrolment counts.

The package loads enrolment data (typed tables and raw agency feed lines) into
DataFrames and answers coverage, totals, statistics, gender and feed-quality
questions with Spark's built-in operators.  Every report is a function from
DataFrame(s) to a lazy DataFrame; the caller decides when to run it.
"""

__version__ = "0.1.0"
