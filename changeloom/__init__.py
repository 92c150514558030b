"""changeloom: change-data-capture replication on Spark.

Reads database change events (Debezium JSON envelopes) from Kafka or from
archived topic tables, decodes them into typed changelogs, and maintains
keyed mirrors, time-versioned histories and changelog joins from them, as
bounded DataFrame jobs or as Structured Streaming queries.
"""

__version__ = "0.1.0"
