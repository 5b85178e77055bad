"""Live TLS probing from executors.

Each task receives Arrow batches of (hostname, port) and probes them with a
bounded thread pool, so a task keeps ``concurrency`` handshakes in flight
instead of one. The inventory is spread over ``partitions`` tasks, by default one
for each core of the cluster; ``partitions x concurrency`` caps the load on the fleet. The handshake verifies
the chain and the hostname against the default trust store, with SNI.

``connect`` can be replaced (for tests, or another TLS stack): it takes
(hostname, port, timeout) and returns (certificate dict as from
``SSLSocket.getpeercert()``, peer address), or raises.
"""

from __future__ import annotations

import socket
import ssl
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from certwatch.config import DEFAULT_ATTEMPTS, DEFAULT_TIMEOUT_SECONDS, OBSERVATION_SCHEMA


def client_context() -> ssl.SSLContext:
    """The probe's TLS settings: default trust store, chain and hostname verified."""
    context = ssl.create_default_context()
    context.check_hostname = True
    context.verify_mode = ssl.CERT_REQUIRED
    return context


def tls_handshake(hostname, port, timeout):
    context = client_context()
    with socket.create_connection((hostname, port), timeout=timeout) as sock:
        with context.wrap_socket(sock, server_hostname=hostname) as tls:
            return tls.getpeercert(), sock.getpeername()[0]


def _dn(value):
    if value is None:
        return None
    return [[{"key": k, "value": v} for k, v in rdn] for rdn in value]


def probe_one(hostname, port, *, connect, attempts, timeout):
    """Probe one endpoint; returns an observation dict and never raises."""
    last_error = None
    for attempt in range(1, attempts + 1):
        try:
            cert, _peer = connect(hostname, port, timeout)
            return {
                "hostname": hostname,
                "port": port,
                "observed_at": datetime.now(timezone.utc),
                "attempts": attempt,
                "not_before": cert.get("notBefore"),
                "not_after": cert.get("notAfter"),
                "issuer": _dn(cert.get("issuer")),
                "subject": _dn(cert.get("subject")),
                "error": None,
            }
        except Exception as exc:  # every failure is data, not a task failure
            last_error = str(exc)
    return {
        "hostname": hostname,
        "port": port,
        "observed_at": datetime.now(timezone.utc),
        "attempts": attempts,
        "not_before": None,
        "not_after": None,
        "issuer": None,
        "subject": None,
        "error": last_error,
    }


class LiveTls:
    """Transport that performs real TLS handshakes from executors."""

    def __init__(
        self,
        attempts: int = DEFAULT_ATTEMPTS,
        timeout: float = DEFAULT_TIMEOUT_SECONDS,
        concurrency: int = 16,
        partitions: int | None = None,
        connect=None,
    ):
        self.attempts = attempts
        self.timeout = timeout
        self.concurrency = concurrency
        self.partitions = partitions
        self.connect = connect or tls_handshake

    def probe(self, hosts: DataFrame) -> DataFrame:
        import pyarrow as pa

        attempts, timeout, concurrency, connect = self.attempts, self.timeout, self.concurrency, self.connect
        dn = pa.list_(pa.list_(pa.struct([("key", pa.string()), ("value", pa.string())])))
        arrow_schema = pa.schema(
            [
                ("hostname", pa.string()),
                ("port", pa.int32()),
                ("observed_at", pa.timestamp("us", tz="UTC")),
                ("attempts", pa.int32()),
                ("not_before", pa.string()),
                ("not_after", pa.string()),
                ("issuer", dn),
                ("subject", dn),
                ("error", pa.string()),
            ]
        )

        def run(batches):
            with ThreadPoolExecutor(max_workers=concurrency) as pool:
                for batch in batches:
                    rows = batch.to_pylist()
                    out = list(
                        pool.map(
                            lambda r: probe_one(
                                r["hostname"], r["port"], connect=connect, attempts=attempts, timeout=timeout
                            ),
                            rows,
                        )
                    )
                    yield pa.RecordBatch.from_pylist(out, schema=arrow_schema)

        # An inventory is a small file, which would otherwise be probed by a single task.
        partitions = self.partitions or hosts.sparkSession.sparkContext.defaultParallelism
        return hosts.select("hostname", "port").repartition(partitions).mapInArrow(run, OBSERVATION_SCHEMA)
