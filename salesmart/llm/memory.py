"""Release freed driver memory so that it does not accumulate over a long sequence of jobs."""

import ctypes
import gc
import sys
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_TRIM_COMMAND = "systemTrimNativeHeap"


@contextmanager
def releasing_memory(spark: SparkSession) -> Iterator[None]:
    """Release freed memory before and after the wrapped block."""
    release_freed_memory(spark)
    yield
    release_freed_memory(spark)


def release_freed_memory(spark: SparkSession) -> None:
    """Return memory that this process and its JVM have freed, but still hold, to the OS.

    Allocators retain the pages used for collected samples and for compiling each new query plan's
    code in the JVM. These pages count towards a container's memory limit, but not any heap limit.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    # NumPy arrays use the C allocator, which can only be trimmed on glibc.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
    _trim_jvm_native_heap(spark)


def _trim_jvm_native_heap(spark: SparkSession) -> None:
    """Run ``jcmd System.trim_native_heap`` via JMX. This is a no-op on JVMs without the command."""
    jvm = spark._jvm
    new_array = spark.sparkContext._gateway.new_array
    args = new_array(jvm.Object, 4)
    args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    args[1] = _TRIM_COMMAND
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # Py4J cannot access methods of a class its module does not export, so reflect on the interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    try:
        next(method for method in methods if method.getName() == "invoke").invoke(
            mbean_server, args
        )
    except Py4JJavaError as error:
        if (
            not error.java_exception.getCause()
            .getClass()
            .getName()
            .startswith("javax.management.")
        ):
            raise
