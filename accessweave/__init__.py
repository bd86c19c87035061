"""Relationship-based row-level access control on Spark.

Given contacts and the dated, directional relationships between them, the
library computes who may view or edit whom, for all users at once, and uses
those grants to filter tables, decide access requests and enforce
per-relationship-type permission policies, in batch or as streams.
"""

__version__ = "0.1.0"
