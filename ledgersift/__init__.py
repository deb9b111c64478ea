"""Spark jobs for anti-money-laundering (AML) audits of a transaction ledger."""

__version__ = "0.1.0"
