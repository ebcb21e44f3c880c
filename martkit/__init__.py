"""martkit: analytics-ready shop marts, incremental loads, reshaping and data checks on Spark.

Every operator is a function from DataFrames (or Columns) to a DataFrame (or Column), built
from native Spark expressions so that Catalyst plans and distributes the work.

Subpackages:

- ``sources``: reading raw feeds with declared schemas, finding sharded tables, generators.
- ``functions``: Column-level string, date, number, hash and URL transforms.
- ``operators``: reshaping, ordering, data checks, incremental loads and run history.
- ``plans``: the shop's pipeline (staging, marts, reports) and its named queries.
- ``streaming``: Structured Streaming jobs for the order feed and page views.
"""

__version__ = "0.1.0"
