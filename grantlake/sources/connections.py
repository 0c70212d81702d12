"""HTTP keep-alive connection pooling, so a task's requests to a host share one handshake."""

import io
from functools import cached_property
from http.client import HTTPConnection, HTTPSConnection
from ssl import SSLError
from urllib.parse import urlsplit
from urllib.request import BaseHandler, OpenerDirector, Request, build_opener
from urllib.response import addinfourl

_MAX_IDLE_HOSTS = 8


class PooledOpener:
    """Opens URLs over pooled connections. A copy pickled for a task starts with an empty pool."""

    def __reduce__(self):
        return PooledOpener, ()

    def open(self, url: str, timeout: float) -> addinfourl:
        """Request a URL as ``urlopen`` does."""
        return self._director.open(url, timeout=timeout)

    @cached_property
    def _director(self) -> OpenerDirector:
        return build_opener(KeepAliveHandler)


class KeepAliveHandler(BaseHandler):
    """Replaces urllib's HTTP handlers, which close the connection after every request.

    Redirects, error statuses and proxied requests are still handled by urllib.
    """

    handler_order = BaseHandler.handler_order - 1

    def __init__(self):
        self._idle: dict[tuple[str, str], HTTPConnection] = {}

    def http_open(self, request: Request) -> addinfourl | None:
        """Send a request over the host's idle connection, reconnecting if the server closed it."""
        if request.host != urlsplit(request.full_url).netloc:
            return None
        if idle_connection := self._idle.pop((request.type, request.host), None):
            try:
                idle_connection.sock.settimeout(request.timeout)
                return self._exchange(idle_connection, request)
            except (ConnectionError, SSLError):
                pass
        connection_cls = HTTPSConnection if request.type == "https" else HTTPConnection
        return self._exchange(
            connection_cls(request.host, timeout=request.timeout), request
        )

    https_open = http_open

    def _exchange(self, connection: HTTPConnection, request: Request) -> addinfourl:
        """Send a request and buffer the full response, as unread bytes prevent connection reuse."""
        try:
            connection.request(
                "GET", request.selector, headers=dict(request.header_items())
            )
            response = connection.getresponse()
            body = io.BytesIO(response.read())
        except BaseException:
            connection.close()
            raise
        if connection.sock:
            self._idle[request.type, request.host] = connection
        if len(self._idle) > _MAX_IDLE_HOSTS:
            self._idle.pop(next(iter(self._idle))).close()
        buffered_response = addinfourl(
            body, response.headers, request.full_url, response.status
        )
        buffered_response.msg = response.reason
        return buffered_response
