"""Build family trees by inferring parent, child and spouse links from resolved mentions.

The sources rarely state relationships explicitly, so each link records the evidence it was inferred from:

* `household`: a census lists the head of a household, followed by the head's spouse and children.
* `shared_record`: people share a surname on the same grave or document, and birth years determine their roles.
* `maiden_name`: exactly one man matching a woman's maiden name and place could have been her father.

Each rule selects one relative per person by sorting or counting, so the number of links grows linearly
with the length of a list. The ancestry graph is acyclic: parents must be born well before their children,
and a person with no birth year can be a parent or a child, but not both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    get,
    isnotnull,
    lead,
    length,
    lit,
    negative,
    when,
)

from waystone.operators.columns import alias_expressions, add_column_suffix, union_all
from waystone.operators.components import connected_components, ancestor_depths
from waystone.operators.merge import deduplicate_by_key
from waystone.operators.sieve import BloomFilter
from waystone.operators.skew import find_hot_keys, salted_join
from waystone.people.resolution import CENSUS_YEAR_TOLERANCE
from waystone.sources.scratch import staged, stage_with_count

# Evidence types, ordered from strongest to weakest.
EVIDENCE = ("household", "shared_record", "maiden_name")

MIN_PARENT_AGE = 16
MAX_MOTHER_AGE = 48
MAX_FATHER_AGE = 60
MAX_SPOUSE_AGE_GAP = 20
# Assumed lifespan and its tolerance, in years, for an adult with only a death year.
TYPICAL_LIFESPAN = 60
LIFESPAN_TOLERANCE = 15

# The relative's fields needed to validate a claim (a candidate link). Embedding them in the claim avoids a join.
_RELATIVE_STRUCT = "struct(person_no, born, died, is_woman_known AS is_woman)"


def family_trees(resolved_df: DataFrame) -> DataFrame:
    """Return one row per person and close relative, given the output of `resolution.resolved_mentions`.

    `relation` is the relative's relationship to the person: 'parent', 'child' or 'spouse'. Every link appears
    in both directions. `evidence` is the strongest evidence type found, and `sightings` counts all supporting
    claims. `tree_id` is the minimum `person_id` in the person's connected component. `generation` is 1 for a
    person with no known parent, and otherwise the maximum parent generation plus one.
    """
    # Polish female first names end in 'a', while male first names rarely do.
    is_woman = (
        "maiden_key IS NOT NULL OR endswith(ifnull(first_key, lower(last_name)), 'a')"
    )
    mentions = staged(
        resolved_df.selectExpr(
            *(
                "source",
                "record_no",
                "position",
                "relation",
                "place_key",
                "last_key",
                "person_no",
                "person_id",
            ),
            *(
                "first_name",
                "last_name",
                "person_birth_year AS born",
                "person_death_year AS died",
            ),
            *("nullif(maiden_key, last_key) AS maiden_key", f"{is_woman} AS is_woman"),
            *(
                "person_mentions > 1 AS recurs",
                "IF(person_mentions > 1, source_uid, NULL) AS source_uid",
            ),
        )
    )
    persons, entries = _persons_and_entries(mentions)
    claims_by_rule = (
        _household_claims(entries),
        _shared_record_claims(entries),
        _maiden_name_claims(persons),
    )
    claims = union_all(
        df.withColumn("evidence", lit(rank)) for rank, df in enumerate(claims_by_rule)
    )
    links, link_count = stage_with_count(_resolve_claims(claims))

    person_ids = persons.select("person_no", "person_id")
    generations = ancestor_depths(
        links.filter("relation = 'parent'").select("person_no", "relative_no")
    )
    tree_members = (
        persons.selectExpr("person_no", "first_name", "last_name", "born AS birth_year")
        .join(person_ids, "person_no")
        .join(_assign_tree_ids(links, person_ids), "person_no")
        .join(generations.toDF("person_no", "depth"), "person_no", "left")
        .withColumn("generation", expr("coalesce(depth, 0) + 1"))
    )
    bidirectional_links = links.selectExpr(
        "stack(2, person_no, relative_no, relation, relative_no, person_no, IF(relation = 'parent', 'child', relation))"
        " AS (person_no, relative_no, relation)",
        "evidence",
        "sightings",
    )
    hot_keys = find_hot_keys(bidirectional_links, ["person_no"], row_count=link_count)
    relatives = salted_join(
        bidirectional_links,
        person_ids.toDF("relative_no", "relative_id"),
        ["relative_no"],
        hot=hot_keys,
    )
    return salted_join(
        relatives.drop("relative_no"), tree_members, ["person_no"], hot=hot_keys
    ).select(
        *(
            "tree_id",
            "generation",
            "person_id",
            "first_name",
            "last_name",
            "birth_year",
        ),
        *(
            "relation",
            "relative_id",
            get(lit(list(EVIDENCE)), "evidence").alias("evidence"),
            "sightings",
        ),
    )


def _persons_and_entries(mentions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each person's most complete mention, and all mentions enriched with `*_known` columns from it.

    Persons with a single mention bypass the shuffle.
    """
    singletons = mentions.filter("NOT recurs")
    recurring = mentions.filter("recurs")
    completeness_flags = (
        length(name) > 0
        for name in ("last_key", "maiden_key", "first_name", "place_key")
    )
    name_columns = ("last_key", "maiden_key", "is_woman")
    person_columns = (
        "person_no",
        "person_id",
        "first_name",
        "last_name",
        "place_key",
        "born",
        "died",
        *name_columns,
    )
    entry_columns = (
        "person_no",
        "source",
        "record_no",
        "position",
        "relation",
        "born",
        "died",
        *name_columns,
    )
    canonical = deduplicate_by_key(
        recurring,
        ["person_no"],
        [*completeness_flags, "source", "source_uid", "position"],
    )
    canonical = staged(canonical.select(*person_columns))
    known_names = add_column_suffix(
        canonical.select("person_no", *name_columns), "_known", ["person_no"]
    )
    enriched = staged(
        salted_join(recurring.select(*entry_columns), known_names, ["person_no"])
    )
    entries = enriched.unionByName(
        singletons.selectExpr(
            *entry_columns, *(f"{name} AS {name}_known" for name in name_columns)
        )
    )
    return canonical.union(singletons.select(*person_columns)), entries


def _assign_tree_ids(links: DataFrame, person_ids: DataFrame) -> DataFrame:
    """Return the `tree_id` of each linked `person_no`."""
    members, member_count = stage_with_count(
        connected_components(links.select("person_no", "relative_no"))
    )
    representatives = members.groupBy("component").agg(
        *alias_expressions(person_no="min(node)")
    )
    tree_ids = representatives.join(person_ids, "person_no").selectExpr(
        "component", "person_id AS tree_id"
    )
    hot_keys = find_hot_keys(members, ["component"], row_count=member_count)
    return salted_join(members, tree_ids, ["component"], hot=hot_keys).selectExpr(
        "node AS person_no", "tree_id"
    )


def _explode_claims(df: DataFrame, *relatives: tuple[str, str]) -> DataFrame:
    """Emit one claim per row and (relation, `_RELATIVE_STRUCT` SQL) pair, dropping nulls and self-links."""
    stack_args = ", ".join(
        f"'{relation}', {relative}" for relation, relative in relatives
    )
    claims = df.selectExpr(
        "person_no",
        "born",
        "died",
        f"stack({len(relatives)}, {stack_args}) AS (relation, kin)",
    )
    is_parent = "relation = 'parent'"
    year_columns = {
        "born": "born",
        "died": "died",
        "born_parent": "kin.born",
        "died_parent": "kin.died",
    }
    # Spouse claims are symmetric, so put each pair in canonical order.
    return claims.filter("kin.person_no != person_no").selectExpr(
        f"IF({is_parent}, person_no, least(person_no, kin.person_no)) AS person_no",
        f"IF({is_parent}, kin.person_no, greatest(person_no, kin.person_no)) AS relative_no",
        "relation",
        f"IF({is_parent}, kin.is_woman, NULL) AS is_mother",
        *(
            f"IF({is_parent}, {year}, NULL) AS {name}"
            for name, year in year_columns.items()
        ),
    )


def _matches_role(role: str) -> Column:
    """Check whether the member's lowercased census `relation` is within edit distance 1 of `role`."""
    return expr(f"levenshtein(lower(relation), '{role}', 1) >= 0")


def _household_claims(mentions: DataFrame) -> DataFrame:
    """Infer spouse and parent claims from census households.

    Each head starts a new household. A blank role is inferred from the member's position, surname and age.
    Window partitions are bounded by one census page, which was a single source row.
    """
    page_window = Window.partitionBy("record_no").orderBy("position")
    household_window = Window.partitionBy("record_no", "head")
    member = expr(f"struct(position, {_RELATIVE_STRUCT} AS kin, last_key, born)")

    def has_role(role: str, fallback_condition: Column) -> Column:
        return _matches_role(role) | (
            expr("coalesce(relation, '') = ''") & fallback_condition
        )

    is_likely_head = (col("position") == 0) | lead(_matches_role("spouse")).over(
        page_window
    )
    is_next_generation = expr(f"born - head.born >= {MIN_PARENT_AGE}")
    members = (
        mentions.filter("source = 'census'")
        .repartition("record_no")
        .withColumn("is_head", has_role("head", is_likely_head))
        .withColumn("head", F.max(when(col("is_head"), member)).over(page_window))
        .withColumn(
            "is_spouse",
            has_role(
                "spouse",
                expr("position = head.position + 1 AND is_woman") & ~is_next_generation,
            ),
        )
        .withColumn(
            "is_child",
            has_role("child", expr("last_key = head.last_key") & is_next_generation),
        )
        .withColumn(
            "spouse", F.min(when(col("is_spouse"), member)).over(household_window)
        )
    )
    return _explode_claims(
        members,
        ("spouse", "IF(is_spouse, head.kin, NULL)"),
        ("parent", "IF(is_child, head.kin, NULL)"),
        ("parent", "IF(is_child, spouse.kin, NULL)"),
    )


def _shared_record_claims(mentions: DataFrame) -> DataFrame:
    """Infer spouse and parent claims among people who share a surname in the same document.

    A woman who took the surname by marriage is matched as spouse to the man closest to her in age. Anyone
    born with the surname is the child of the youngest man and the youngest such woman old enough to be parents.

    Missing names are filled from the person's other entries. A person with only a death year is selected
    as a parent only if no candidate with a birth year qualifies.
    """
    entries = (
        mentions.filter("source = 'document'")
        .withColumn("last_key", coalesce("last_key", "last_key_known"))
        .withColumn(
            "maiden_key",
            expr("coalesce(maiden_key, nullif(maiden_key_known, last_key))"),
        )
        .withColumn("about", expr(f"coalesce(born, died - {TYPICAL_LIFESPAN})"))
        .filter("last_key IS NOT NULL AND about IS NOT NULL")
        .repartition("record_no")
    )
    family_window = Window.partitionBy("record_no", "last_key")
    birth_order_window = family_window.orderBy("about")
    parent_window = birth_order_window.rangeBetween(
        Window.unboundedPreceding, -MIN_PARENT_AGE
    )
    male_candidate = expr(
        f"IF(is_woman_known, NULL, struct(about, born, {_RELATIVE_STRUCT} AS kin))"
    )
    parent_candidate = expr(
        f"struct(born IS NOT NULL AS is_dated, about, {_RELATIVE_STRUCT} AS kin)"
    )
    with_candidates = entries.withColumns(
        {
            "older": F.max(male_candidate).over(birth_order_window),
            "father": F.max(when(~col("is_woman_known"), parent_candidate)).over(
                parent_window
            ),
            "mother": F.max(when(isnotnull("maiden_key"), parent_candidate)).over(
                parent_window
            ),
            "younger": F.min(male_candidate).over(family_window.orderBy(desc("about"))),
        }
    )
    husband = expr(
        "IF(older IS NULL OR younger.about - about < about - older.about, younger, older)"
    )
    max_age_gap = f"{MAX_SPOUSE_AGE_GAP} + IF(husband.born + born IS NULL, {LIFESPAN_TOLERANCE}, 0)"
    is_married = (
        f"maiden_key IS NOT NULL AND abs(husband.about - about) <= {max_age_gap}"
    )
    return _explode_claims(
        with_candidates.withColumn("husband", husband),
        ("spouse", f"IF({is_married}, husband.kin, NULL)"),
        ("parent", "IF(maiden_key IS NULL, father.kin, NULL)"),
        ("parent", "IF(maiden_key IS NULL, mother.kin, NULL)"),
    )


def _maiden_name_claims(persons: DataFrame) -> DataFrame:
    """Infer a woman's father when exactly one candidate fits her maiden name, place and birth year.

    Candidates are counted for each year they could have had a child, which avoids a pairwise join.
    """
    join_keys = ["place_key", "maiden_key", "born"]
    eligible_persons = persons.filter("place_key IS NOT NULL AND born IS NOT NULL")
    daughters = eligible_persons.filter("maiden_key IS NOT NULL").select(
        "person_no", *join_keys, "died"
    )
    unambiguous_fathers = (
        eligible_persons.filter("NOT is_woman")
        .withColumnRenamed("is_woman", "is_woman_known")
        .selectExpr("place_key", "last_key AS maiden_key", f"{_RELATIVE_STRUCT} AS man")
        .withColumn(
            "born",
            expr(
                f"explode(sequence(man.born + {MIN_PARENT_AGE}, man.born + {MAX_FATHER_AGE}))"
            ),
        )
        .filter("man.died IS NULL OR born <= man.died + 1")
        .filter(BloomFilter(daughters.select(*join_keys)).admits(*join_keys))
        .groupBy(*join_keys)
        .agg(*alias_expressions(father="min(man)", candidates="count(*)"))
        .filter("candidates = 1")
    )
    return _explode_claims(
        salted_join(daughters, unambiguous_fathers, join_keys), ("parent", "father")
    )


def _resolve_claims(claims: DataFrame) -> DataFrame:
    """Deduplicate spouse claims and select each person's best-supported father and mother with plausible years."""
    group_keys = [name for name in claims.columns if name != "evidence"]
    links = staged(
        claims.groupBy(*group_keys).agg(
            *alias_expressions(evidence="min(evidence)", sightings="count(*)")
        )
    )
    census_tolerance = (
        f"IF(evidence = {EVIDENCE.index('household')}, {CENSUS_YEAR_TOLERANCE}, 0)"
    )
    max_parent_age = (
        f"IF(is_mother, {MAX_MOTHER_AGE}, {MAX_FATHER_AGE}) + {census_tolerance}"
    )
    output_columns = ("person_no", "relative_no", "relation", "evidence", "sightings")
    plausible_links = (
        links.filter("relation = 'parent'")
        .filter(f"(coalesce(born, died) - born_parent < {MIN_PARENT_AGE}) IS NOT TRUE")
        .filter(
            f"(born - born_parent > {max_parent_age} OR born > died_parent + 1) IS NOT TRUE"
        )
        .selectExpr(
            *output_columns,
            "is_mother",
            "born IS NOT NULL AS is_dated",
            "born_parent IS NOT NULL AS is_parent_dated",
        )
    )
    order_by = [negative("evidence"), "is_parent_dated", "sightings", "relative_no"]
    best_links = staged(
        deduplicate_by_key(plausible_links, ["person_no", "is_mother"], order_by)
    )
    undated_parents = (
        best_links.filter("NOT is_parent_dated")
        .selectExpr("relative_no AS person_no")
        .distinct()
    )
    undated_links = best_links.filter("NOT is_dated").join(
        undated_parents, "person_no", "left_anti"
    )
    spouse_links = links.filter("relation = 'spouse'")
    return union_all(
        df.select(*output_columns)
        for df in (best_links.filter("is_dated"), undated_links, spouse_links)
    )
