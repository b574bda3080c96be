"""SparkSession configuration for the jobs, and helpers for parallelism."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# These do not affect results, so they are also applied to externally created sessions, unless already set.
_TUNING_DEFAULTS = {
    # With ICU mappings the first lower() in every JVM spends many seconds building tables.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("buyerpulse").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_settings(
        spark,
        {
            **_TUNING_DEFAULTS,
            "spark.sql.shuffle.partitions": str(get_task_slots(spark)),
        },
    )
    return spark


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str] = _TUNING_DEFAULTS
) -> None:
    """Apply each setting that is not already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_task_slots(spark: SparkSession) -> int:
    """Return the default parallelism in local mode, or `get_shuffle_partitions` on a cluster, which may scale up."""
    return (
        spark.sparkContext.defaultParallelism
        if is_local(spark)
        else get_shuffle_partitions(spark)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to make use of idle cores.

    Returns their results in order. If one fails, the others still finish before its error is raised.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
