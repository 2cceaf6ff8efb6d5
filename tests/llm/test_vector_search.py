import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support.comparing import assert_same_table, to_sorted_rows
from tests.support.tables import create_df
from waystone.llm import queries, sql
from waystone.llm.vector_search import ApproximationFile, VectorIndex, to_fixed_point

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>, block string"


@pytest.mark.parametrize("bits, spread", [(1, 2), (6, 500), (8, 10**9)])
def test_search_matches_brute_force(spark, bits, spread):
    vectors = np.random.default_rng(bits).integers(-spread, spread, (300, 6))
    vectors[::3] = vectors[0]
    vectors_df = create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    index = VectorIndex.build(vectors_df, bits, block_components=600)
    results_df = index.search(
        vectors_df.filter("vec_id % 20 = 0"), 7, skip_own_id=True, block_components=50
    )
    expected = []
    for query_id in range(0, 300, 20):
        ranked = sorted(
            (-int(vectors[query_id] @ vectors[vec_id]), vec_id)
            for vec_id in range(300)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -distance)
            for rank, (distance, vec_id) in enumerate(ranked[:7], 1)
        ]
    assert to_sorted_rows(results_df) == expected


def test_distance_bounds_prune_most_exact_vector_reads(spark):
    vectors = np.random.default_rng(0).normal(0, 128, (4000, 64)).astype(int)
    index = VectorIndex.build(
        create_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    )
    va_file = ApproximationFile(index.files.first().asDict(), index.cells_per_axis)
    (lower,), (upper,) = va_file.distance_bounds(vectors[:1])
    distances = -vectors @ vectors[0]
    assert (lower <= distances).all() and (distances <= upper).all()
    top_k, _ = va_file.nearest(vectors[0], np.arange(4000), lower, upper, 10)
    assert (
        top_k.tolist() == np.argsort(distances, kind="stable")[:10].tolist()
        and va_file.vectors_read < 200
    )


@pytest.mark.parametrize("size", [0, 40])
def test_index_save_load_round_trip(spark, tmp_path, size):
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        enumerate(np.random.default_rng(0).integers(-99, 99, (40, 5)).tolist()),
    )
    index = VectorIndex.build(
        vectors_df.filter(col("vec_id") < size), bits=3, block_components=12
    )
    index.save(f"{tmp_path}/index")
    actual = to_sorted_rows(
        VectorIndex.load(spark, f"{tmp_path}/index").search(vectors_df, 3)
    )
    assert (
        actual == to_sorted_rows(index.search(vectors_df, 3))
        and len(actual) == 3 * size
    )


def test_handles_edge_case_vectors_and_empty_input(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan")]),
        (8, [float("-inf")]),
        (None, [1.0]),
    ]
    rows = [
        (1, [1.0, -0.0001]),
        (2, [0.5]),
        (2, [0.5]),
        (3, []),
        (4, [0.0, 1.0, 9.0]),
        *invalid_rows,
    ]
    embeddings_df = create_df(spark, "vec_id bigint, embedding array<float>", rows)
    vectors_df = embeddings_df.withColumn("vector", to_fixed_point(col("embedding")))
    index = VectorIndex.build(vectors_df, block_components=2)
    results_df = index.search(
        vectors_df.filter("vec_id NOT BETWEEN 2 AND 4"), 10, skip_own_id=True
    )
    assert to_sorted_rows(results_df) == [
        (1, 1, 2, 1024 * 512),
        (1, 2, 3, 0),
        (1, 3, 4, -1024),
    ]
    assert index.search(vectors_df.limit(0), 10).count() == 0
    assert VectorIndex.build(vectors_df.limit(0)).search(vectors_df, 10).count() == 0


def test_sample_results_match_duckdb(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'"
        )
        expected = connection.sql(sql.NEAREST_EMBEDDINGS).to_arrow_table()
    assert_same_table(queries.nearest_embeddings(spark, sample_dir).toArrow(), expected)
