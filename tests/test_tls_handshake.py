"""Real TLS handshakes in memory (no socket) with certificates made up for the test."""

import ssl
import subprocess

import pytest

from certwatch.config import AuditSettings, OBSERVATION_SCHEMA
from certwatch.functions.errors import classify_error
from certwatch.operators.assess import assess
from certwatch.operators.tls import client_context, probe_one


def _openssl(*args, cwd):
    subprocess.run(["openssl", *args], cwd=cwd, check=True, capture_output=True)


@pytest.fixture(scope="module")
def pki(tmp_path_factory):
    """A made-up CA, a server certificate it signed for a.example, and a self-signed one."""
    d = tmp_path_factory.mktemp("pki")
    _openssl("req", "-x509", "-newkey", "rsa:2048", "-nodes", "-keyout", "ca.key", "-out", "ca.pem",
             "-days", "30", "-subj", "/C=US/O=Made-up Test CA/CN=Made-up Test Root",
             "-addext", "basicConstraints=critical,CA:TRUE", "-addext", "keyUsage=critical,keyCertSign,cRLSign",
             cwd=d)
    _openssl("req", "-newkey", "rsa:2048", "-nodes", "-keyout", "srv.key", "-out", "srv.csr",
             "-subj", "/CN=a.example", cwd=d)
    (d / "ext.cnf").write_text(
        "subjectAltName=DNS:a.example\nbasicConstraints=CA:FALSE\nkeyUsage=digitalSignature,keyEncipherment\n"
        "extendedKeyUsage=serverAuth\nauthorityKeyIdentifier=keyid,issuer\n"
    )
    _openssl("x509", "-req", "-in", "srv.csr", "-CA", "ca.pem", "-CAkey", "ca.key", "-CAcreateserial",
             "-out", "srv.pem", "-days", "10", "-extfile", "ext.cnf", cwd=d)
    _openssl("req", "-x509", "-newkey", "rsa:2048", "-nodes", "-keyout", "self.key", "-out", "self.pem",
             "-days", "10", "-subj", "/CN=a.example", "-addext", "subjectAltName=DNS:a.example", cwd=d)
    return d


def _server(pki, name):
    context = ssl.SSLContext(ssl.PROTOCOL_TLS_SERVER)
    context.load_cert_chain(str(pki / f"{name}.pem"), str(pki / f"{name}.key"))
    return context


def _memory_connect(pki, server_name):
    """A connect function whose 'network' is a pair of memory buffers."""

    def connect(hostname, port, timeout):
        context = client_context()
        context.load_verify_locations(str(pki / "ca.pem"))
        c_in, c_out, s_in, s_out = ssl.MemoryBIO(), ssl.MemoryBIO(), ssl.MemoryBIO(), ssl.MemoryBIO()
        client = context.wrap_bio(c_in, c_out, server_hostname=hostname)
        server = _server(pki, server_name).wrap_bio(s_in, s_out, server_side=True)
        client_done = server_done = False
        for _ in range(20):
            for side in ("client", "server"):
                try:
                    if side == "client" and not client_done:
                        client.do_handshake()
                        client_done = True
                    elif side == "server" and not server_done:
                        server.do_handshake()
                        server_done = True
                except ssl.SSLWantReadError:
                    pass
                s_in.write(c_out.read())
                c_in.write(s_out.read())
            if client_done and server_done:
                return client.getpeercert(), "192.0.2.10"
        raise TimeoutError("timed out")

    return connect


def test_verified_handshake_is_assessed(spark, pki):
    obs = probe_one("a.example", 443, connect=_memory_connect(pki, "srv"), attempts=2, timeout=5)
    assert obs["error"] is None and obs["attempts"] == 1
    results = assess(spark.createDataFrame([obs], OBSERVATION_SCHEMA), AuditSettings(run_date="x")).first()
    assert (results.is_valid, results.cert_issuer, results.cert_subject) == (True, "Made-up Test CA", "a.example")
    assert results.cert_status == "expiring soon" and results.days_to_expiry in (9, 10)


@pytest.mark.parametrize(
    "hostname,server,label",
    [("b.example", "srv", "Wrong Hostname"), ("a.example", "self", "Untrusted Root")],
)
def test_rejected_handshakes_are_classified(spark, pki, hostname, server, label):
    obs = probe_one(hostname, 443, connect=_memory_connect(pki, server), attempts=2, timeout=5)
    assert obs["attempts"] == 2 and obs["error"]
    results = assess(spark.createDataFrame([obs], OBSERVATION_SCHEMA), AuditSettings(run_date="x")).first()
    assert results.is_valid is False and results.cert_status == "invalid"
    row = spark.createDataFrame([(hostname, obs["error"])], "h string, e string").select(
        classify_error("h", "e").alias("c")
    ).first()
    assert row.c.error_label == label, obs["error"]
