"""Loan data-quality and portfolio analytics on Spark.

The package reads an origination feed of loan applications and a loan-servicing
feed of snapshots, flags rule violations on every row without dropping any,
derives risk, affordability and delinquency fields, joins approved applications
to their latest servicing record and reports on quality, cohorts, risk and
installer partners. Every job is a function from DataFrames (or table paths) to
a DataFrame, so Catalyst plans the whole chain and nothing is collected to the
Spark driver.

Layout:

* ``functions`` - column expressions (stripping, strict dates, buckets, exact
  half-up rates, flag packing).
* ``sources`` - table readers, the export-file CSV parser and the sinks.
* ``operators`` - validation, enrichment, portfolio, reports, upserts, graph,
  sketches and models.
* ``plans`` - the analytical reports and the end-to-end batch job.
* ``streaming`` - Structured Streaming versions of validation and monitoring.
"""

from loanflow.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
