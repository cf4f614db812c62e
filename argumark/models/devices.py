"""Map devices to ONNX Runtime execution providers for pretrained encoders.

A device is either ``cpu`` or a GPU backend such as ``cuda``. With a GPU backend, each task uses the GPU assigned by the
Spark scheduler, which requires ``spark.executor.resource.gpu.*`` and ``spark.task.resource.gpu.amount``. Without Spark
GPU scheduling, an explicit index such as ``cuda:0`` pins all tasks on a machine to that GPU.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import TaskContext
from pyspark.resource import ResourceInformation
from pyspark.sql import SparkSession

from argumark.shipping import ship_package

CPU = "cpu"
# ONNX Runtime execution provider for each device type.
PROVIDERS = {
    CPU: "CPUExecutionProvider",
    "cuda": "CUDAExecutionProvider",
    "tensorrt": "TensorrtExecutionProvider",
    "rocm": "ROCMExecutionProvider",
}


class DeviceError(ValueError):
    """Raised when the requested device is unknown or unavailable."""


def resolve_provider(
    device: str, resources: Mapping[str, ResourceInformation]
) -> tuple[str, dict[str, str]]:
    """Return the execution provider and options for ``device``, given the task's assigned ``resources``."""
    device_type, _, index = device.partition(":")
    if device_type not in PROVIDERS or not (index or "0").isdecimal():
        raise DeviceError(
            f"The device {device!r} is unknown. Choose one of {', '.join(PROVIDERS)}."
        )
    if device_type == CPU:
        return PROVIDERS[CPU], {}
    if not index and "gpu" not in resources:
        raise DeviceError(
            f"Tasks get no GPU. Set spark.task.resource.gpu.amount, or name one, as in {device_type}:0."
        )
    return PROVIDERS[device_type], {"device_id": index or resources["gpu"].addresses[0]}


def get_task_provider(device: str) -> tuple[str, dict[str, str]]:
    """Call ``resolve_provider`` for the current task and check that the provider is available in ONNX Runtime."""
    import onnxruntime

    task_context = TaskContext.get()
    provider, options = resolve_provider(
        device, task_context.resources() if task_context else {}
    )
    if provider not in onnxruntime.get_available_providers():
        raise DeviceError(
            f"The device {device!r} is unavailable: the executors' ONNX Runtime lacks {provider}."
        )
    return provider, options


def require_device(spark: SparkSession, device: str) -> None:
    """Fail fast if executors cannot use ``device``. The check runs in one task, as the driver's hardware may differ."""

    def check_device(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            get_task_provider(device)
        except DeviceError as error:
            yield pa.record_batch({"complaint": [str(error)]})

    if device != CPU:
        ship_package(spark)
        if (
            errors := spark.range(1, numPartitions=1)
            .mapInArrow(check_device, "complaint string")
            .collect()
        ):
            raise DeviceError(errors[0].complaint)
