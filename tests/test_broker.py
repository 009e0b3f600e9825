"""Broker subscription options; the connection itself needs a broker and its connector."""

from __future__ import annotations

import pytest

from keelson.sources.broker import describe_options, topic_options


def test_options_carry_caller_security_and_mask_secrets():
    # Made-up credentials for the test only.
    security = {
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": "PlainLoginModule required username='u' password='p';",
    }
    opts = topic_options("broker-1:9092", "lotto.people", security)
    assert opts["subscribe"] == "lotto.people"
    assert opts["kafka.sasl.mechanism"] == "PLAIN"
    assert describe_options(opts)["kafka.sasl.jaas.config"] == "****"
    assert "password" not in str(describe_options(opts))


def test_non_kafka_security_option_is_refused():
    with pytest.raises(ValueError):
        topic_options("b:9092", "t", {"sasl.mechanism": "PLAIN"})
