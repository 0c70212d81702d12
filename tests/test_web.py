"""Tests for the HTTP client, using a fake socket that returns canned responses."""

import io
from http.client import HTTPConnection, HTTPSConnection

import pytest
from pyspark import cloudpickle

from grantlake.sources import web
from grantlake.sources.connections import PooledOpener
from grantlake.sources.web import Response, http_get

RESPONSE_HEADS = {
    "/refused": "403 Forbidden\r\nContent-Type: text/html",
    "/moved": "302 Found\r\nLocation: https://files.example/a.csv",
    "/last": "200 OK\r\nContent-Type: text/csv\r\nConnection: close",
}


class TimeoutStream(io.BytesIO):
    def readline(self, size):
        raise TimeoutError


class FakeSocket:
    """Socket stub that echoes the request path as the response body."""

    def __init__(self, host):
        self.host = host
        self.closed = False
        self.hung_up = False
        self.timeout = None

    def sendall(self, request):
        self.path = request.split()[1].decode()

    def makefile(self, mode):
        if self.path == "/slow":
            return TimeoutStream()
        head = RESPONSE_HEADS.get(self.path, "200 OK\r\nContent-Type: text/csv")
        content_length = len(self.path) + (self.path == "/cut")
        response = (
            f"HTTP/1.1 {head}\r\nContent-Length: {content_length}\r\n\r\n{self.path}"
        )
        return io.BytesIO(b"" if self.hung_up else response.encode())

    def settimeout(self, seconds):
        self.timeout = seconds

    def close(self):
        self.closed = True


@pytest.fixture
def wires(monkeypatch):
    """Install a fresh connection pool and return a list that records the fake sockets it opens."""
    sockets = []

    def fake_connect(connection):
        connection.sock = FakeSocket(connection.host)
        sockets.append(connection.sock)

    monkeypatch.setattr(HTTPConnection, "connect", fake_connect)
    monkeypatch.setattr(HTTPSConnection, "connect", fake_connect)
    monkeypatch.setenv("no_proxy", "*")
    monkeypatch.setattr(web, "_OPENER", PooledOpener())
    return sockets


@pytest.mark.parametrize(
    ("url", "answer"),
    [
        (
            "HTTPS://a.example/é 1%20.csv",
            Response(200, "text/csv", b"/%C3%A9%201%20.csv"),
        ),
        ("https://a.example/refused", Response(403, "text/html")),
        ("https://a.example/moved", Response(200, "text/csv", b"/a.csv")),
        ("https://a.example/slow", Response()),
        ("http://a.example/cut", Response()),
        ("file:///etc/hostname", Response(400)),
    ],
)
def test_http_get_returns_response_on_success_and_failure(wires, url, answer):
    assert http_get(url, 1) == answer


def test_requests_to_same_host_reuse_connection(wires):
    paths = ["a", "refused", "moved", "moved", "b"]
    bodies = [http_get(f"https://a.example/{path}", 7).content for path in paths]
    assert bodies == [b"/a", None, b"/a.csv", b"/a.csv", b"/b"]
    assert [(sock.host, sock.timeout) for sock in wires] == [
        ("a.example", 7),
        ("files.example", 7),
    ]


@pytest.mark.parametrize("path", ["last", "slow", "cut", "idle"])
def test_reconnects_after_connection_is_closed(wires, path):
    http_get(f"https://a.example/{path}", 1)
    wires[0].hung_up = True
    assert http_get("https://a.example/next", 1) == Response(200, "text/csv", b"/next")
    assert [sock.closed for sock in wires] == [True, False]


def test_client_with_open_connections_is_picklable(wires):
    response = http_get("https://a.example/a", 1)
    assert (
        cloudpickle.loads(cloudpickle.dumps(http_get))("https://a.example/a", 1)
        == response
    )


def test_pool_evicts_oldest_connections(wires):
    for host_index in range(20):
        http_get(f"https://{host_index}.example/", 1)
    assert [sock.closed for sock in wires] == [True] * 12 + [False] * 8
