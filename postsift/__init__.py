"""postsift: Spark DataFrame jobs for monitoring text channels.

Channel posts land from a feed; model calls judge, deduplicate, extract and
summarize them; a product catalog is checked for novelty; digests are rendered
and delivered.  Every job here is a lazy ``DataFrame -> DataFrame`` plan (or a
Structured Streaming query) that Spark partitions and shuffles, so the same
code runs on a laptop and on a large cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
