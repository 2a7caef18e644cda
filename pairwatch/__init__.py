"""pairwatch: find keys in a message stream whose first message got no follow-up in time.

Every key of a keyed message topic should receive a second message within a timeout
(five minutes by default). The library computes, as Spark jobs over the topic's
records, which keys were alerted, completed, still pending or revived, together with
per-key counts, their changelog, data-quality reports on the raw topic dump, the
sender's console plans, the processor's launch history, and streaming forms of the
same verdicts built on Structured Streaming.

Layout:

- ``sources``: fixed-schema readers and writers for the topic, sender log and launches.
- ``functions``: column expressions (value decoding, key classes, plan-line parsing).
- ``operators``: DataFrame operators (counts, verdicts, ranks, quality checks, ...).
- ``plans``: ready-to-run jobs taking ``(spark, data_dir)``.
- ``streaming``: Structured Streaming jobs and the stateful verdict processor.
"""

DEFAULT_TIMEOUT_SECONDS = 300
