"""visitlens: user-activity analytics on Spark.

Traffic (page views and visitors per minute of a search log), follow-graph
analytics (follow lists, degrees, ranks, communities), click-stream totals
(batch and Structured Streaming) and warehouse-table utilities, all written
as DataFrame jobs so that Catalyst plans them and the cluster scales them.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
