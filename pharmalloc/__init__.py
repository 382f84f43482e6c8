"""Product-level revenue estimation for drug markets, as Spark DataFrame operators.

Quarterly deliveries give each market's (country, quarter, category) total revenue
and a ranking of the drugs sold in it. The engine keeps the delivered tables
current by key, summarizes revenue, splits each market's revenue over its ranked
drugs in proportion to 1/rank, adds reproducible Monte Carlo uncertainty bands,
and stores the results partitioned by quarter.
"""

__version__ = "0.1.0"
