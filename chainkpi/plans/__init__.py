"""Ready-to-run jobs and reports. Each is a function that takes a SparkSession and a directory of input tables.

Jobs that write accept an output directory. If it is omitted, they write to a new temporary
directory that lasts as long as the Spark application. Each module has a ``<module>_sql`` counterpart
with reference queries in plain DuckDB SQL, and the tests compare the results of the two.
"""

from datetime import UTC, datetime

# Results never depend on the system clock. This fixed timestamp is used when the caller omits `as_of`.
DEFAULT_AS_OF = datetime(2024, 1, 31, tzinfo=UTC)
