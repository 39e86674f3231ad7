"""wayline: transport analytics on Apache Spark.

Turns traffic-alert captures and feed snapshots, fatal-crash CSV files and
fixed-width rail waybills into typed, validated tables, and provides the
DataFrame operators and jobs that analyse them: pattern and time-window
filters, code normalisation, duplicate detection, local-time features,
grouped statistics, route-distance quality reports, proximity and
point-in-polygon joins, JDBC transfer, and incremental ingestion with
Structured Streaming.

Every operator is a ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function whose work is declared with the DataFrame API, so Catalyst plans it
and the work spreads over the cluster.
"""

__version__ = "0.1.0"
