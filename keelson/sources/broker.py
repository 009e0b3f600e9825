"""A live message-broker topic as a stream, with caller-supplied connection options.

The stream has the envelope the landed copies have (key, value, topic, partition, offset,
timestamp, timestampType), so every decoder and job in this package runs on it unchanged.
Credentials are passed in by the caller (for example from a secret store) and never logged or
kept here; ``describe_options`` masks them for display.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.sources.feeds import ENVELOPE_SCHEMA

# Option names whose values must never be shown.
SECRET_OPTIONS = ("kafka.sasl.jaas.config", "kafka.ssl.keystore.password",
                  "kafka.ssl.truststore.password", "kafka.ssl.key.password")


def topic_options(bootstrap_servers: str, topic: str, security: dict[str, str] | None = None,
                  starting_offsets: str = "latest") -> dict[str, str]:
    """Options for subscribing to one topic.

    ``security`` holds the caller's ``kafka.*`` security settings (protocol, SASL mechanism
    and JAAS configuration, endpoint identification).  A new query starts at
    ``starting_offsets``; a restarted one resumes from its checkpoint.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    for k, v in (security or {}).items():
        if not k.startswith("kafka."):
            raise ValueError(f"security option {k!r} must start with 'kafka.'")
        opts[k] = v
    return opts


def describe_options(options: dict[str, str]) -> dict[str, str]:
    """The options with secret values masked."""
    return {k: ("****" if k in SECRET_OPTIONS else v) for k, v in options.items()}


def subscribe(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The topic as a streaming DataFrame of message envelopes.

    Needs the Spark Kafka connector on the cluster's class path.
    """
    stream = spark.readStream.format("kafka").options(**options).load()
    return stream.select(*ENVELOPE_SCHEMA.fieldNames())
