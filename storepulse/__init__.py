"""storepulse: store-level hiring signals as Spark jobs.

Given a roster of stores and the landed responses of job searches made for
them, storepulse validates and deduplicates the roster, derives ranked search
requests, extracts and cleans job listings from JSON and HTML search results
and detail pages, attributes listings to job boards, and reduces everything
to one result row per store, with retry merging, run reports and live
progress on Structured Streaming.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions; only HTML parsing crosses into Python, through one
Arrow-batched ``mapInArrow`` pass per page table.
"""

__version__ = "0.1.0"
