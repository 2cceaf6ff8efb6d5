"""Test person resolution and family trees against ground truth. All people in the test data are synthetic."""

import itertools
import json
import random
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests.support.comparing import assert_same_rows, run_sql
from tests.support.tables import create_table_df, create_df
from waystone.people import queries, sql
from waystone.people.accuracy import genealogy_accuracy
from waystone.people.families import family_trees
from waystone.people.resolution import person_resolution, resolved_mentions


def make_document(uid, place, *people):
    fields = ("FirstName", "LastName", "BirthYear", "DeathYear", "MaidenName")
    return {
        "_uid": uid,
        "Place": place,
        "Persons": json.dumps([dict(zip(fields, person)) for person in people]),
    }


def page(uid, place, year, *members):
    entries = [
        dict(zip(("FirstName", "LastName", "Age", "Relation"), member))
        for member in members
    ]
    return {
        "_uid": uid,
        "Place": place,
        "Year": str(year),
        "FamilyInfo": json.dumps(entries),
    }


def tables(spark, documents, pages):
    return create_table_df(spark, "registry_objects", documents), create_table_df(
        spark, "registry_census", pages
    )


def sources_by_person(resolved):
    sources = defaultdict(set)
    for row in resolved.collect():
        sources[row.person_id].add(row.source_uid)
    return list(sources.values())


def test_resolution_merges_spelling_variants_and_separates_namesakes(any_spark):
    documents = [
        make_document("grave", "Łąkowa", ("Józefa", "Kowalska", 1850, 1920, "Wójcik")),
        make_document("no accents", "LAKOWA", ("JOZEFA", "Kowalska", 1850, 1920)),
        make_document("typo", "Łąkowa", ("Józefa", "Kowlska", "ok. 1851", 1920)),
        make_document("death only", "Łąkowa", ("Józefa", "Kowallska", "18??", 1920)),
        make_document("elsewhere", "Wola", ("Józefa", "Kowalska", 1850, 1920)),
        make_document("granddaughter", "Łąkowa", ("Józefa", "Kowalska", 1900, 1980)),
        make_document(
            "sister-in-law", "Łąkowa", ("Józefa", "Kowalska", 1851, None, "Lis")
        ),
        make_document("died young", "Łąkowa", ("Józefa", "Kowalska", 1850, 1852)),
        make_document("undated", "Łąkowa", ("Józefa", "Kowalska")),
    ]
    pages = [
        page("as a girl", "Łąkowa", 1858, ("Józefa", "Wójcik", 9)),
        page("as a wife", "Łąkowa", 1880, ("Józefa", "Kowalska", 26)),
        page("other village", "Górki", 1880, ("Józefa", "Kowalska", 30)),
    ]
    people = sources_by_person(person_resolution(*tables(any_spark, documents, pages)))
    assert {
        "grave",
        "no accents",
        "typo",
        "death only",
        "elsewhere",
        "as a girl",
        "as a wife",
    } in people
    assert len(people) == 6


def test_similar_names_are_not_merged_across_sexes_at_similar_frequency_or_within_a_record(
    spark,
):
    years = range(1700, 1750, 9)
    common_name_docs = [
        make_document(
            str(year), "Wola", ("Józef", "Mazur", year), ("Marian", "Kot", year)
        )
        for year in years
    ]
    documents = [
        make_document(
            "couple",
            "Wola",
            ("Józef", "Nowak", 1850, 1920),
            ("Józefa", "Nowak", 1851, 1921, "Lis"),
        ),
        make_document(
            "brothers",
            "Wola",
            ("Marian", "Dudek", 1860, 1930),
            ("Marcan", "Dudek", 1861, 1930),
        ),
        make_document("one", "Wola", ("Piotr", "Sowa", 1870, 1940)),
        make_document("other", "Wola", ("Piotr", "Soja", 1871, 1940)),
    ]
    resolved = resolved_mentions(*tables(spark, common_name_docs + documents, []))
    assert {row.person_mentions for row in resolved.collect()} == {1}
    spouses = family_trees(resolved).filter("relation = 'spouse'")
    assert {row.first_name for row in spouses.collect()} == {"Józef", "Józefa"}


def test_common_name_with_matching_years_is_not_merged_across_villages(spark):
    documents = [
        make_document(str(n), f"Village {n} {n}", ("Jan", "Nowak", 1700 + n // 2, 1800))
        for n in range(50)
    ]
    assert (
        len(sources_by_person(person_resolution(*tables(spark, documents, [])))) == 50
    )


def test_incomplete_mention_is_merged_only_on_unique_match(spark):
    documents = [
        make_document("grave", "Wola", ("Anna", "Lis", 1850, 1920)),
        make_document("no first name", "Wola", (None, "Lis", None, 1920)),
        make_document("no surname", "Wola", ("Anna", " ", 1850)),
        make_document("no place", None, ("Anna", "Lis", 1850)),
        make_document("no years", "Wola", ("Anna", "Lis")),
        make_document("twin", "Wola", ("Piotr", "Lis", 1850, 1900)),
        make_document("either twin", "Wola", (None, "Lis", 1850)),
        make_document("born later", "Wola", (None, "Lis", 1890, 1920)),
        make_document("name alone", None, ("Anna", "Lis")),
    ]
    cousins = page("cousins", "Wola", 1880, ("Jan", "Kot", 10), ("Jan", "Kot", 12))
    people = sources_by_person(person_resolution(*tables(spark, documents, [cousins])))
    assert {"grave", "no first name", "no surname", "no place", "no years"} in people
    assert len(people) == 7


def test_resolution_precision_and_recall_on_noisy_data(spark):
    rng = random.Random(1)
    syllables = ["ka", "ło", "mi", "rzę", "sto", "wą", "by", "gru", "dze", "pó"]
    first_names, surnames, places = (
        ["".join(rng.sample(syllables, 3)) + suffix for _ in range(count)]
        for count, suffix in ((25, "n"), (30, "wicz"), (6, "ice"))
    )

    def add_noise(name):
        index = rng.randrange(len(name))
        head, tail = name[:index], name[index:]
        variants = [
            name.upper(),
            unicodedata.normalize("NFD", name),
            head + tail[1:],
            head + "x" + tail,
        ]
        return rng.choice(variants) if rng.random() < 0.15 else name

    documents, pages = [], []
    for person in range(600):
        first, last, place = map(rng.choice, (first_names, surnames, places))
        birth_year = rng.randrange(1750, 1900)
        death_year = birth_year + rng.randrange(20, 90)
        documents.append(
            make_document(
                f"{person}:grave",
                place,
                (add_noise(first), add_noise(last), birth_year, death_year),
            )
        )
        noisy_years = rng.choice(
            [
                (birth_year, death_year),
                (None, death_year),
                (birth_year, "?"),
                (f"ok. {birth_year + 2}", death_year),
            ]
        )
        documents.append(
            make_document(
                f"{person}:note",
                add_noise(place),
                (add_noise(first), add_noise(last), *noisy_years),
            )
        )
        pages.append(
            page(
                f"{person}:page",
                place,
                birth_year + 15,
                (add_noise(first), last, 15 + rng.randrange(-3, 4)),
            )
        )
        if person % 10 == 0:
            # Hard negatives: a twin sister, a namesake in another village, and neighbours with similar surnames.
            documents.append(
                make_document(
                    f"{person}s:grave",
                    place,
                    (first + "a", last, birth_year, death_year + 1),
                )
            )
            documents.append(
                make_document(
                    f"{person}n:grave",
                    "Odległa",
                    (first, last, birth_year + 1, death_year),
                )
            )
            for name in ("Sowa", "Soja"):
                documents.append(
                    make_document(
                        f"{person}{name}:grave",
                        place,
                        (first, name, birth_year, death_year),
                    )
                )

    people = sources_by_person(person_resolution(*tables(spark, documents, pages)))
    is_true_match = [
        a.split(":")[0] == b.split(":")[0]
        for sources in people
        for a, b in itertools.combinations(sources, 2)
    ]
    assert sum(is_true_match) / len(is_true_match) >= 0.98
    assert sum(is_true_match) / (3 * 600) >= 0.9


def test_sample_precision_and_recall_against_moderator_labels(spark, sample_dir):
    sources = {"objects": "document", "census": "census"}
    person_ids = {
        row[:3]: row.person_id
        for row in queries.person_resolution(spark, sample_dir).collect()
    }
    confusion_matrix = Counter()
    for review in pq.read_table(f"{sample_dir}/person_reviews.parquet").to_pylist():
        mention_keys = [
            (
                sources[review[f"source_{s}"]],
                review[f"record_uid_{s}"],
                review[f"position_{s}"],
            )
            for s in "ab"
        ]
        if all(key in person_ids for key in mention_keys):
            confusion_matrix[
                person_ids[mention_keys[0]] == person_ids[mention_keys[1]],
                review["is_same_person"],
            ] += 1
    tp = confusion_matrix[True, True]
    fp = confusion_matrix[True, False]
    fn = confusion_matrix[False, True]
    assert tp / (tp + fp) > 0.9 and tp / (tp + fn) > 0.85


def test_links_three_generations_from_household_maiden_name_and_shared_record(spark):
    household = [
        ("Adam", "Lisowski", 40, "head"),
        ("Ewa", "Lisowska", 35, "SPOUSE"),
        ("Piotr", "Lisowski", 10, "chld"),
    ]
    grave = [
        ("Jan", "Nowak", 1848, 1910),
        ("Zofia", "Nowak", 1852, 1930, "Lisowska"),
        ("Marek", "Nowak", 1880, 1950),
    ]
    resolved = resolved_mentions(
        *tables(
            spark,
            [make_document("g", "Wola", *grave)],
            [page("p", "Wola", 1850, *household)],
        )
    )
    links = family_trees(resolved).collect()
    names = {row.person_id: row.first_name for row in links}
    actual = {
        (row.first_name, row.relation, names[row.relative_id], row.evidence)
        for row in links
    }
    assert {link for link in actual if link[1] == "parent"} == {
        ("Piotr", "parent", "Adam", "household"),
        ("Piotr", "parent", "Ewa", "household"),
        ("Zofia", "parent", "Adam", "maiden_name"),
        ("Marek", "parent", "Jan", "shared_record"),
        ("Marek", "parent", "Zofia", "shared_record"),
    }
    couples = {link[::2] for link in actual if link[1] == "spouse"}
    assert couples == {
        ("Adam", "Ewa"),
        ("Ewa", "Adam"),
        ("Jan", "Zofia"),
        ("Zofia", "Jan"),
    }
    assert {link[2::-2] for link in actual if link[1] == "child"} == {
        link[::2] for link in actual if link[1] == "parent"
    }
    assert len({row.tree_id for row in links}) == 1
    generations = {row.first_name: row.generation for row in links}
    assert generations == {
        "Adam": 1,
        "Ewa": 1,
        "Jan": 1,
        "Piotr": 2,
        "Zofia": 2,
        "Marek": 3,
    }


def test_blank_roles_and_missing_years_produce_acyclic_links(spark):
    household = page(
        "p",
        "Wola",
        1850,
        ("Adam", "Lis", 40),
        ("Ewa", "Lis", 35, ""),
        ("Piotr", "Lis", None, "child"),
    )
    grave = make_document(
        "g",
        "Górki",
        ("Jan", "Nowak", None, 1910),
        ("Zofia", "Nowak", 1852, 1930, "Sowa"),
    )
    # Two men with no birth year are each listed as the other's child, which would create a cycle.
    death_only_doc = make_document(
        "u", "Dwór", ("Karol", "Kot", None, 1900), ("Marek", "Kot", None, 1905)
    )
    conflicting_pages = [
        page(
            head,
            "Dwór",
            1860,
            (head, "Kot", None, "head"),
            (child, "Kot", None, "child"),
        )
        for head, child in itertools.permutations(["Karol", "Marek"])
    ]
    links = family_trees(
        resolved_mentions(
            *tables(spark, [grave, death_only_doc], [household, *conflicting_pages])
        )
    ).collect()
    names = {row.person_id: row.first_name for row in links}
    actual = {(row.first_name, row.relation, names[row.relative_id]) for row in links}
    assert {link[::2] for link in actual if link[1] == "parent"} == {
        ("Piotr", "Adam"),
        ("Piotr", "Ewa"),
    }
    assert {("Adam", "spouse", "Ewa"), ("Jan", "spouse", "Zofia")} <= actual


def test_accuracy_ignores_duplicate_unlabelled_and_unmatched_reviews(spark):
    mentions = [
        ("document", "d", 0, "ann"),
        ("census", "d", 0, "ann"),
        ("document", "d", 1, "bob"),
    ]
    resolved = create_df(
        spark,
        "source string, source_uid string, position int, person_id string",
        mentions,
    )
    trees = create_df(
        spark,
        "person_id string, relative_id string, relation string",
        [("ann", "bob", "parent")],
    )

    def make_review(review_id, source_b, position_b, **verdict):
        base_fields = {
            "review_id": review_id,
            "source_a": "objects",
            "record_uid_a": "d",
            "position_a": 0,
        }
        return {
            **base_fields,
            "source_b": source_b,
            "record_uid_b": "d",
            "position_b": position_b,
            **verdict,
        }

    positive_pairs = [
        (1, "census", 0),
        (1, "census", 0),
        (2, "objects", 1),
        (3, "objects", 9),
        (4, None, None),
    ]
    person_reviews = [
        make_review(*pair, is_same_person=True) for pair in positive_pairs
    ] + [make_review(5, "census", 0)]
    kinship_reviews = [
        make_review(n, "objects", 1, relation=relation)
        for n, relation in enumerate(["parent", "spouse", None])
    ]
    reviews = create_table_df(spark, "person_reviews", person_reviews), create_table_df(
        spark, "kinship_reviews", kinship_reviews
    )
    assert {
        row.link: row[1:]
        for row in genealogy_accuracy(resolved, trees, *reviews).collect()
    } == {
        "same_person": (2, 1, 0, 1, 1.0, 0.5),
        "parent": (2, 1, 1, 0, 0.5, 1.0),
        "child": (2, 0, 0, 0, None, None),
        "spouse": (2, 0, 0, 1, None, 0.0),
    }


def test_excludes_impossible_and_ambiguous_parents(spark):
    household = [
        ("Adam", "Lis", 40, "head"),
        ("Stefan", "Lis", 30, "child"),
        ("Karol", "Gość", 12, "lodger"),
    ]
    ambiguous_daughter = make_document(
        "g", "Wola", ("Zofia", "Nowak", 1852, 1930, "Lis")
    )
    resolved = resolved_mentions(
        *tables(spark, [ambiguous_daughter], [page("p", "Wola", 1850, *household)])
    )
    assert family_trees(resolved).isEmpty()


def test_edge_case_mentions_are_preserved_and_resolved_deterministically(
    spark, strained_spark, awkward_dir
):
    resolved = queries.person_resolution(spark, awkward_dir)
    rows = resolved.collect()
    assert len({row[:3] for row in rows}) == len(rows)
    assert len(rows) == sum(
        run_sql(source, awkward_dir).num_rows
        for source in (sql.PERSONS_TABLE, sql.CENSUS_MEMBERS)
    )
    assert Counter(row.person_id for row in rows) == {
        row.person_id: row.person_mentions for row in rows
    }
    assert_same_rows(queries.person_resolution(strained_spark, awkward_dir), resolved)


def test_sample_family_trees_are_consistent(spark, sample_dir):
    links = queries.family_trees(spark, sample_dir).collect()
    people = {row.person_id: row for row in links}
    parent_links = [row for row in links if row.relation == "parent"]
    assert max(Counter(row.person_id for row in parent_links).values()) == 2
    birth_years = [
        (row.birth_year, people[row.relative_id].birth_year) for row in parent_links
    ]
    assert all(
        child - parent >= 16 for child, parent in birth_years if child and parent
    )
    assert not {row.person_id for row in parent_links if not row.birth_year} & {
        row.relative_id for row in parent_links
    }
    assert all(
        row.generation > people[row.relative_id].generation for row in parent_links
    )
    assert all(row.tree_id == people[row.relative_id].tree_id for row in links)
