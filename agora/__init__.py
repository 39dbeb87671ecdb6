"""Agora: marketplace analytics on Apache Spark.

Reports, chart datasets, reusable DataFrame operators, data-quality checks,
load/export jobs and streaming jobs over an online-marketplace data model
(orders, order lines, payments, customers, sellers, products, a category
translation list and zip-code geolocation).

Every analysis is a function from a :class:`~agora.model.Tables` set (or a
DataFrame) to a lazy DataFrame; Catalyst plans and runs it.  Only the jobs
in :mod:`agora.jobs` and :mod:`agora.streaming` touch storage.
"""

from agora.model import Tables

__all__ = ["Tables"]
