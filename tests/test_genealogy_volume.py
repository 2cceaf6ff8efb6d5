"""Test the shuffle volume of the genealogy jobs. All people in the test data are synthetic."""

import random

import pytest

from tests.support.plans import measure_shuffle_bytes
from tests.test_genealogy import make_document, tables
from waystone.people.accuracy import genealogy_accuracy
from waystone.people.families import family_trees
from waystone.people.resolution import resolved_mentions
from waystone.sources.scratch import staged

GRAVE_COUNT = 4000


@pytest.fixture(scope="module")
def resolution(spark):
    """Resolve grave records that each list a father and son, and return the resolved mentions and shuffle bytes."""
    session = spark.newSession()
    rng = random.Random(1)
    graves = []
    resolved = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for _ in range(GRAVE_COUNT):
        uid = rng.randbytes(10).hex()
        surname = "".join(rng.sample("bcdefghijklmnoprstuwz", 8))
        graves.append(
            make_document(
                uid,
                "Wola",
                ("Jan", surname, 1820, 1890),
                ("Piotr", surname, 1850, 1920),
            )
        )

    def resolve():
        resolved.append(staged(resolved_mentions(*tables(session, graves, []))))
        return resolved[0]

    shuffle_bytes = measure_shuffle_bytes(session, resolve)
    return resolved[0], shuffle_bytes


def test_resolving_unique_names_stays_within_shuffle_budget(resolution):
    resolved, shuffle_bytes = resolution
    assert shuffle_bytes < 1200 * GRAVE_COUNT
    ids = [row.person_id for row in resolved.orderBy("person_no").collect()]
    assert ids == sorted(set(ids)) and len(ids) == 2 * GRAVE_COUNT


def test_trees_are_built_without_shuffling_ids_at_every_step(resolution):
    resolved, _ = resolution
    assert (
        measure_shuffle_bytes(resolved.sparkSession, lambda: family_trees(resolved))
        < 800 * GRAVE_COUNT
    )


def test_accuracy_does_not_shuffle_unreviewed_mentions_or_links(resolution):
    resolved, _ = resolution
    trees = resolved.selectExpr(
        "person_id", "person_id AS relative_id", "'spouse' AS relation"
    )
    key_exprs = {
        "source": "'objects'",
        "record_uid": "source_uid",
        "position": "bigint(position)",
    }
    pairs = staged(
        resolved.limit(5).selectExpr(
            *(
                f"{key_exprs[name]} AS {name}_{side}"
                for name in key_exprs
                for side in "ab"
            )
        )
    )
    reviews = pairs.selectExpr("*", "true AS is_same_person"), pairs.selectExpr(
        "*", "'spouse' AS relation"
    )
    assert (
        measure_shuffle_bytes(
            resolved.sparkSession, lambda: genealogy_accuracy(resolved, trees, *reviews)
        )
        < 20 * GRAVE_COUNT
    )
