"""landfall: turns at-least-once CSV event extracts into trustworthy analytics tables on Spark.

The library reads the landing layer (a listing of delivered files and their raw lines), binds
columns by header name, parses and validates every copy, keeps the newest valid copy of each
event, maintains per-user daily activity and checks every refresh. Every step is a DataFrame
transformation, so Catalyst plans it and it scales with the cluster.
"""

__all__ = ["schema"]
