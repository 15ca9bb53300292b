"""Campaign data engine on Spark.

Allocates single-use coupon codes to campaign leads, reports shortages and
reservation conflicts, rolls back batches that cannot be served, prunes empty
outputs, turns delimited lead extracts into XML delivery packages, keeps a
message catalogue, manages audiences and summarises e-mail responses in batch
or as streams.  Every job is a function from DataFrames to DataFrames; writing
is a separate step (see ``campaignflow.sources.sinks``).
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
