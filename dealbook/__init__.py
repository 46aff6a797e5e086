"""dealbook: CRM change feeds to typed tables, reports and snapshots on Spark.

The package is a set of ``DataFrame -> DataFrame`` functions with I/O kept at
the edges:

* ``dealbook.sources``    read stored tables and landed response pages
* ``dealbook.functions``  business rules and parsing as Spark ``Column`` expressions
* ``dealbook.operators``  typed entity views, reports, analyses, merge and snapshots
* ``dealbook.plans``      jobs that compose them: refresh, exports, view catalog
* ``dealbook.streaming``  the merge driven by Structured Streaming
"""

from dealbook.config import CrmConfig, DEFAULT_CONFIG

__all__ = ["CrmConfig", "DEFAULT_CONFIG"]
