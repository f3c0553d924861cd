"""Test executor dependencies and partitioning invariance across queries."""

import io
import pickle

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer

from shelfmatch.llm import queries
from tests.llm import corpora
from tests.support import assert_same_records, collect_records

PYTHON_WORKER_QUERIES = [
    queries.quality_rules,
    queries.language_id,
    queries.toxicity,
    queries.token_counts,
    queries.sentencepiece_ids,
    queries.suffix_array_dedup,
    queries.simhash_near_dedup,
    queries.lm_scoring,
]


class BareExecutor(pickle.Unpickler):
    def find_class(self, module, name):
        assert not module.startswith("shelfmatch"), f"a task needs {module}.{name}"
        is_broadcast = module == Broadcast.__module__
        return str if is_broadcast else super().find_class(module, name)


@pytest.mark.parametrize("query", PYTHON_WORKER_QUERIES)
def test_executors_do_not_require_shelfmatch_installed(
    spark, small_dir, monkeypatch, query
):
    original_dumps = CloudPickleSerializer.dumps
    pickled_commands = []

    def capture_dumps(serializer, value):
        pickled_commands.append(original_dumps(serializer, value))
        return pickled_commands[-1]

    monkeypatch.setattr(CloudPickleSerializer, "dumps", capture_dumps)
    query(spark, small_dir)
    assert [BareExecutor(io.BytesIO(command)).load() for command in pickled_commands]


@pytest.fixture(scope="module")
def dealt_anew(spark, small_dir, tmp_path_factory):
    """Write a repartitioned, reordered copy of the smallest dataset with extra columns."""
    output_dir = tmp_path_factory.mktemp("dealt_anew")
    for table in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{small_dir}/{table}.parquet")
        widened_df = df.selectExpr(
            *[f"1 AS {name}" for name in corpora.CONFLICTING_COLUMN_NAMES], "*"
        )
        widened_df.repartition(13).write.parquet(f"{output_dir}/{table}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "query", [*PYTHON_WORKER_QUERIES, queries.decontamination, queries.pii]
)
def test_results_are_independent_of_partitioning(spark, small_dir, dealt_anew, query):
    assert_same_records(
        collect_records(query(spark, dealt_anew)),
        collect_records(query(spark, small_dir)),
    )
