"""A gRPC client for the seniority service. Requires ``grpcio`` on the executors."""

from functools import cache

from google.protobuf import descriptor_pb2, message_factory

from askonce.service.client import Client, Message, ServiceError, ServiceOverloaded

try:
    import grpc
except ImportError:
    grpc = None

# The service's wire format. Fields are numbered from 1 in the order given, and each message type
# is wrapped in a "...Batch" message as repeated field 1, "batch".
METHOD = "/SeniorityService/InferSeniority"
MESSAGE_SCHEMAS = {
    "SeniorityRequest": {
        "uuid": "TYPE_STRING",
        "company": "TYPE_STRING",
        "title": "TYPE_STRING",
    },
    "SeniorityResponse": {"uuid": "TYPE_STRING", "seniority": "TYPE_INT32"},
}


class GrpcSeniorityClient(Client):
    """Calls ``host:port``. Any gRPC error, including a timeout, raises :class:`ServiceError`."""

    def __init__(
        self, address: str = "localhost:8080", timeout_s: float = 30, tls: bool = False
    ):
        if grpc is None:
            raise ImportError("GrpcSeniorityClient needs the grpcio package.")
        if tls:
            self._channel = grpc.secure_channel(address, grpc.ssl_channel_credentials())
        else:
            self._channel = grpc.insecure_channel(address)
        self._infer = self._channel.unary_unary(METHOD)
        self._timeout_s = timeout_s

    def call(self, requests: list[Message]) -> list[Message]:
        classes = message_classes()
        request_bytes = classes["SeniorityRequestBatch"](
            batch=requests
        ).SerializeToString()
        try:
            response_bytes = self._infer(request_bytes, timeout=self._timeout_s)
        except grpc.RpcError as error:
            status = error.code().name
            error_class = (
                ServiceOverloaded if status == "RESOURCE_EXHAUSTED" else ServiceError
            )
            raise error_class(status) from error
        responses = classes["SeniorityResponseBatch"].FromString(response_bytes).batch
        return [
            {"uuid": response.uuid, "seniority": response.seniority}
            for response in responses
        ]

    def close(self) -> None:
        self._channel.close()


@cache
def message_classes() -> dict[str, type]:
    """Return the protobuf classes by name, built at runtime so no generated code is needed."""
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="askonce_service", syntax="proto3"
    )
    for name, fields in MESSAGE_SCHEMAS.items():
        message = file_proto.message_type.add(name=name)
        for number, (field_name, field_type) in enumerate(fields.items(), start=1):
            message.field.add(
                name=field_name, number=number, type=field_type, label="LABEL_OPTIONAL"
            )
        file_proto.message_type.add(name=f"{name}Batch").field.add(
            name="batch",
            number=1,
            type="TYPE_MESSAGE",
            type_name=name,
            label="LABEL_REPEATED",
        )
    return message_factory.GetMessages([file_proto])
