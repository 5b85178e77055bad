"""certwatch: a Spark-native audit of TLS certificates across a fleet of endpoints.

The audit probes every (hostname, port) of an inventory, classifies the certificate
or the failure with native Spark column expressions, stores the results as a
snapshot table and splits them into expired, expiring and invalid findings.
Analytics over the probe log (trends, transitions, outages) and streaming
variants of the same rules live beside it.

Sub-packages:

* ``functions`` - Column -> Column rules (hostname check, error rules, certificate
  time parsing, expiry, distinguished names, bucket predicates).
* ``operators`` - DataFrame -> DataFrame steps (probe, assess, findings, report,
  probe-log analytics, inventory checks).
* ``sources`` - reading inputs and writing results tables with atomic commits.
* ``plans`` - whole jobs that take ``(spark, data_dir)`` and return a DataFrame.
* ``streaming`` - Structured Streaming jobs over the probe log.
"""

from certwatch.config import AuditSettings

__all__ = ["AuditSettings"]
