from contextlib import contextmanager

import pytest

from reelmill.operators import correlation, joins, ranking
from reelmill.plans import people
from reelmill.session import create_session_builder, settings

# The tests run many tiny jobs, which do not benefit from a large heap or the optimising JIT compiler.
JVM_OPTIONS = "-XX:+UseParallelGC -Xmn768m -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1"


def create_local_session(default_checkpoint_dir, extra_settings=None):
    builder = create_session_builder("reelmill-tests").master("local[*]")
    session = builder.config(
        map={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            **(extra_settings or {}),
        }
    ).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(default_checkpoint_dir))
    return session


@contextmanager
def large_input_paths(spark):
    """Force the large-input code paths on small data: multiple partitions, hot-key splitting, no broadcast joins."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with pytest.MonkeyPatch.context() as patch, settings(spark, overrides):
        patch.setattr(joins, "BROADCAST_ROWS", 0)
        patch.setattr(joins, "HOT_KEY_ROWS", 5)
        patch.setattr(ranking, "TIE_BLOCK_ROWS", 5)
        patch.setattr(correlation, "WINDOW_CELLS", 0)
        patch.setattr(people, "FEW_PEOPLE", 1)
        yield
