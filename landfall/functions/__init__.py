"""Column expressions: CSV field splitting, timestamp, label and price parsing, hashing, dates.

Every function here takes and returns `Column`s built from built-in Spark SQL functions, so they run
as generated code on the executors; none of them is a Python UDF.
"""

from landfall.functions.csv_fields import blank_to_null, csv_fields, header_names
from landfall.functions.hashing import row_hash, hash_prefix_value
from landfall.functions.labels import canonical_label
from landfall.functions.prices import parse_price, price_is_invalid
from landfall.functions.timestamps import parse_utc_timestamp, timestamp_format

__all__ = [
    "blank_to_null",
    "canonical_label",
    "csv_fields",
    "hash_prefix_value",
    "header_names",
    "parse_price",
    "parse_utc_timestamp",
    "price_is_invalid",
    "row_hash",
    "timestamp_format",
]
