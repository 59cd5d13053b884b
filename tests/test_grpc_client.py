"""Tests for the gRPC client's wire format and errors, using a mock channel that opens no port."""

from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from askonce import ServiceError, ServiceOverloaded
from askonce.service import grpc_client

REQUEST = {"uuid": "7", "company": "A", "title": "CEO"}


class RpcError(Exception):
    def code(self):
        return SimpleNamespace(name=self.args[0])


@pytest.fixture
def channel(monkeypatch):
    channel = Mock()
    fake_grpc = SimpleNamespace(insecure_channel=lambda _: channel, RpcError=RpcError)
    monkeypatch.setattr(grpc_client, "grpc", fake_grpc)
    return channel


def test_wire_format(channel):
    infer_rpc = channel.unary_unary.return_value
    infer_rpc.return_value = b"\x0a\x05\x0a\x017\x10\x06"
    client = grpc_client.GrpcSeniorityClient(timeout_s=5)
    assert client.call([REQUEST]) == [{"uuid": "7", "seniority": 6}]
    channel.unary_unary.assert_called_once_with("/SeniorityService/InferSeniority")
    infer_rpc.assert_called_once_with(
        b"\x0a\x0b\x0a\x017\x12\x01A\x1a\x03CEO", timeout=5
    )
    client.close()
    channel.close.assert_called_once()


@pytest.mark.parametrize(
    ("status", "failure"),
    [("UNAVAILABLE", ServiceError), ("RESOURCE_EXHAUSTED", ServiceOverloaded)],
)
def test_maps_status_codes_to_service_errors(channel, status, failure):
    channel.unary_unary.return_value.side_effect = RpcError(status)
    with pytest.raises(ServiceError, match=status) as exc_info:
        grpc_client.GrpcSeniorityClient().call([REQUEST])
    assert exc_info.type is failure
