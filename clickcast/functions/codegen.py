"""Helpers that keep Spark's generated code within the JVM's JIT compilation limit."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def without_whole_stage_codegen(value: Column) -> Column:
    """Wrap the value in a no-op that disables whole-stage codegen for its projection.

    Spark fuses a scan and its projections into one generated method, and the JVM does not
    JIT-compile methods over 8,000 bytes. Processing two dozen columns can exceed that limit and
    halve throughput. A projection that contains a higher-order function is not fused.
    """
    return F.transform(F.array(value), lambda x: x)[0]
