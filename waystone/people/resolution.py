"""Entity resolution: match mentions in documents and censuses to persons, tolerating spelling variation.

1. Normalize names and places to match keys without case, accents, doubled letters or feminine endings.
2. Treat a key at edit distance 1 from a much more frequent one as a misspelling of it, but never across
   sexes, and not when both appear in the same source record.
3. Deduplicate mentions that now match on every field into profiles, so a frequently mentioned person is one row.
4. Link each profile to its single best match among higher-quality profiles, if there is one.
5. Treat each connected component of profiles as one person, unless their maiden names differ.
6. Attach a profile missing its first name, surname, place or years to the person its other fields uniquely match.

Linking to just one profile prevents an ambiguous mention from merging two people with the same name. Candidate
pairs are blocked by name, place and year range, and skewed blocks are split across tasks.

Most people are mentioned once, so each step first filters out the rows that it cannot change and shuffles only the
rest, using numeric surrogate keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    exists,
    explode,
    expr,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from waystone.functions.text import unaccented
from waystone.operators.columns import (
    computed_once,
    alias_expressions,
    alias_columns,
    add_column_suffix,
)
from waystone.operators.components import connected_components
from waystone.operators.sieve import BloomFilter, sparse_lookup
from waystone.operators.similarity import one_edit_pairs
from waystone.operators.skew import (
    block_join,
    salted_join,
    column_salted_join,
    with_group_totals,
)
from waystone.people.mentions import census_members, persons_table
from waystone.people.timeline import is_plausible_year
from waystone.sources.scratch import release_staged, staged, stage_with_count

MENTION_KEY = ["source", "source_uid", "position"]

# Maximum total year difference between two documents, and maximum error in a census age.
DOCUMENT_YEAR_TOLERANCE = 2
CENSUS_YEAR_TOLERANCE = 5

# A similar spelling must be this many times more frequent across the registry to replace a key.
SPELLING_MARGIN = 5
# Equal names and years at different places match only if the name has at most this many distinct lifespans.
# This keeps the false match probability below one in several hundred, regardless of registry size.
MAX_NAME_FREQUENCY_ACROSS_PLACES = 20

# The spelling vocabulary for each key. Polish women's first names end in 'a', and men's hardly ever do.
_VOCABULARIES = {
    "place_key": "'places'",
    "first_key": "IF(endswith(first_key, 'a'), 'women', 'men')",
    "last_key": "'surnames'",
    "maiden_key": "'surnames'",
}
_MIN_CORRECTED_LENGTH = 4
# Profiles with the same name are compared only within buckets of this many years.
_YEAR_BUCKET_SIZE = 12
_PROFILE_COLUMNS = [*_VOCABULARIES, "birth_year", "death_year", "census_year"]
_IS_IDENTIFIABLE = "first_key IS NOT NULL AND last_key IS NOT NULL AND coalesce(birth_year, death_year) IS NOT NULL"
# Fields that identify a person. Death years are encoded as a negative `year`.
_MATCH_FIELDS = ("first_key", "last_key", "place_key", "year")


def _name_key(name: str) -> Column:
    return nullif(regexp_replace(unaccented(name), r"(.)(?=\1)", ""), lit(""))


def _surname_key(name: str) -> Column:
    """Build a surname key, normalizing feminine Polish endings to the masculine form (Kowalska to Kowalski)."""
    return regexp_replace(_name_key(name), r"(?<=sk|ck|dzk)a\z", "i")


def all_mentions(objects: DataFrame, census: DataFrame) -> DataFrame:
    """Return document and census mentions in a common schema, with match keys added and implausible years nulled."""
    return _with_match_keys(_raw_mentions(objects, census))


def _raw_mentions(objects: DataFrame, census: DataFrame) -> DataFrame:
    document_mentions = persons_table(
        objects, with_position=True, place=col("Place")
    ).selectExpr(
        *("'document' AS source", "record_uid AS source_uid", "position", "place"),
        *("first_name", "last_name", "maiden_name", "birth_year", "death_year"),
    )
    census_mentions = census_members(census).selectExpr(
        *("'census' AS source", "census_uid AS source_uid", "position", "place"),
        *("first_name", "last_name", "birth_year", "census_year", "relation"),
    )
    return document_mentions.unionByName(census_mentions, allowMissingColumns=True)


def _with_match_keys(mentions: DataFrame) -> DataFrame:
    return mentions.withColumns(
        {
            **{
                year: when(is_plausible_year(year), col(year))
                for year in ("birth_year", "death_year")
            },
            "place_key": _name_key("place"),
            "first_key": _name_key("first_name"),
            "last_key": _surname_key("last_name"),
            "maiden_key": _surname_key("maiden_name"),
        }
    )


def correct_spellings(key_counts: DataFrame) -> DataFrame:
    """Replace each key with the most frequent spelling one edit away, if `SPELLING_MARGIN` times as frequent or more.

    `key_counts` holds staged rows of keys with their frequency in `uses`. A surname is only corrected to one that
    occurs in the same place. First and last names are left unchanged where `is_deliberate` is true.
    """
    stack_args = ", ".join(
        f"{vocabulary}, {key}" for key, vocabulary in _VOCABULARIES.items()
    )
    spellings = staged(
        key_counts.selectExpr(
            "uses",
            f"stack({len(_VOCABULARIES)}, {stack_args}) AS (vocabulary, spelling)",
        )
        .filter(f"length(spelling) >= {_MIN_CORRECTED_LENGTH}")
        .groupBy("vocabulary", "spelling")
        .agg(*alias_expressions(uses="sum(uses)"))
    )
    symmetric_pairs = "stack(2, spelling_a, uses_a, spelling_b, uses_b, spelling_b, uses_b, spelling_a, uses_a)"
    candidates = staged(
        one_edit_pairs(spellings, "spelling", ["vocabulary"])
        .selectExpr(
            "vocabulary", f"{symmetric_pairs} AS (rare, rare_uses, usual, uses)"
        )
        .filter(f"uses >= {SPELLING_MARGIN} * rare_uses")
    )

    def select_most_frequent(pairs: DataFrame, scope: str) -> DataFrame:
        return staged(
            pairs.groupBy(scope, "rare").agg(expr("min_by(usual, (-uses, usual))"))
        )

    def apply_fixes(df: DataFrame, key: str, scope: str, fixes: DataFrame) -> DataFrame:
        # The staged fixes are a plain table, so Spark can choose a broadcast or skew join based on its size.
        fixes = fixes.toDF("_scope", key, "_usual")
        joined = df.withColumn("_scope", expr(scope)).join(
            fixes, ["_scope", key], "left"
        )
        return joined.withColumn(key, coalesce("_usual", key)).drop("_scope", "_usual")

    global_fixes = select_most_frequent(
        candidates.filter("vocabulary != 'surnames'"), "vocabulary"
    )
    surnames = (
        key_counts.selectExpr(
            "place_key", "explode(array(last_key, maiden_key)) AS spelling"
        )
        .dropna()
        .distinct()
    )
    surnames = apply_fixes(
        surnames, "place_key", _VOCABULARIES["place_key"], global_fixes
    ).distinct()
    surname_pairs = one_edit_pairs(
        staged(surnames), "spelling", ["place_key"]
    ).selectExpr(
        "place_key",
        "stack(2, spelling_a, spelling_b, spelling_b, spelling_a) AS (rare, usual)",
    )
    surname_fixes = select_most_frequent(
        surname_pairs.join(
            candidates.filter("vocabulary = 'surnames'"), ["rare", "usual"]
        ),
        "place_key",
    )

    fix_filter = BloomFilter(
        global_fixes.union(surname_fixes).select("vocabulary", "rare")
    )
    may_need_fix = fix_filter.admits("place_key", "last_key") | fix_filter.admits(
        "place_key", "maiden_key"
    )
    for key in ("place_key", "first_key"):
        may_need_fix |= fix_filter.admits(expr(_VOCABULARIES[key]), key)
    corrected = apply_fixes(
        key_counts.filter(may_need_fix),
        "place_key",
        _VOCABULARIES["place_key"],
        global_fixes,
    )
    corrected = apply_fixes(
        corrected,
        "first_key",
        f"IF(is_deliberate, NULL, {_VOCABULARIES['first_key']})",
        global_fixes,
    )
    corrected = apply_fixes(
        corrected, "last_key", "IF(is_deliberate, NULL, place_key)", surname_fixes
    )
    return staged(
        apply_fixes(corrected, "maiden_key", "place_key", surname_fixes)
    ).unionByName(key_counts.filter(~may_need_fix))


def resolved_mentions(objects: DataFrame, census: DataFrame) -> DataFrame:
    """Return `all_mentions` with corrected keys, a `person_id`, and that person's mention count and years.

    The `person_id` is derived from the person's first mention. An incomplete mention that matches several people, or
    that lacks two of first name, surname, place and years, resolves to a separate person. `person_no` and `record_no`
    are surrogate keys for the person and the source record, ordered like their ids and valid only within one result.
    """
    numbered = _numbered_mentions(objects, census)
    mentions = correct_spellings(numbered.withColumn("uses", lit(1)))
    mentions = mentions.withColumn(
        "lone_no", expr(f"IF({_IS_IDENTIFIABLE}, NULL, mention_no)")
    )
    # A profile takes the `mention_no` and `record_no` of its first mention.
    profile_aggs = alias_expressions(
        profile="min(mention_no)", record_no="min(record_no)", uses="count(*)"
    )
    profiles, profile_count = stage_with_count(
        mentions.groupBy(*_PROFILE_COLUMNS, "lone_no").agg(*profile_aggs)
    )

    identifiable = profiles.filter(_IS_IDENTIFIABLE)
    edges = _best_match_edges(identifiable, profile_count).union(
        _same_lifespan_edges(identifiable)
    )
    components = staged(connected_components(edges).toDF("profile", "component"))
    person_ids = numbered.select(
        *alias_columns(
            person_no=col("mention_no"), person_id=concat_ws("/", *MENTION_KEY)
        )
    )
    persons = staged(
        _resolve_persons(
            profiles,
            staged(_attach_incomplete_profiles(profiles, components)),
            person_ids,
        )
    )
    singleton_defaults = {
        "person_no": col("mention_no"),
        "person_id": concat_ws("/", *MENTION_KEY),
        "person_mentions": col("uses"),
        "person_birth_year": col("birth_year"),
        "person_death_year": col("death_year"),
    }
    resolved = sparse_lookup(
        computed_once(mentions, digest=_profile_digest()), persons, ["digest"]
    )
    resolved = resolved.withColumns(
        {name: coalesce(name, default) for name, default in singleton_defaults.items()}
    )
    return resolved.drop("digest", "mention_no", "lone_no", "uses", "is_deliberate")


def person_resolution(objects: DataFrame, census: DataFrame) -> DataFrame:
    """Return one row per document or census mention, with its original spelling and its resolved person."""
    return resolved_mentions(objects, census).select(
        *MENTION_KEY,
        *("first_name", "last_name", "maiden_name", "birth_year", "death_year"),
        *("person_id", "person_mentions", "person_birth_year", "person_death_year"),
    )


def _numbered_mentions(objects: DataFrame, census: DataFrame) -> DataFrame:
    """Stage `all_mentions` with `is_deliberate` and the order-preserving surrogate keys `mention_no` and `record_no`."""
    raw_mentions = staged(_raw_mentions(objects, census))
    with_record_key = raw_mentions.withColumn(
        "record", concat_ws("/", "source", "source_uid", lit(""))
    )
    numbered = staged(
        _flag_deliberate_variants(
            _with_match_keys(with_record_key.repartitionByRange("record"))
        )
        .sortWithinPartitions("record", col("position").cast("string"))
        .withColumn("serial", monotonically_increasing_id())
        .withColumn(
            "mention_no", F.min("serial").over(Window.partitionBy("record", "position"))
        )
        .withColumn("record_no", F.min("serial").over(Window.partitionBy("record")))
        .drop("record", "serial")
    )
    release_staged(raw_mentions)
    return numbered


def _flag_deliberate_variants(mentions: DataFrame) -> DataFrame:
    """Add `is_deliberate`: whether the same record has a full name one edit away, implying two distinct people.

    Each window partition is bounded by one source record, which was originally a single row.
    """

    def has_one_edit_variant(compare_col: str, partition_col: str) -> Column:
        record_names = collect_set(compare_col).over(
            Window.partitionBy("record", partition_col)
        )
        return exists(
            record_names, lambda other: levenshtein(other, col(compare_col), 1) == 1
        )

    is_deliberate = has_one_edit_variant(
        "first_key", "last_key"
    ) | has_one_edit_variant("last_key", "first_key")
    return mentions.withColumn("is_deliberate", is_deliberate)


def _profile_digest() -> Column:
    """Return the hash used as the join key between a profile and its mentions."""
    return unhex(md5(to_json(struct(*_PROFILE_COLUMNS, "lone_no"))))


def _profile_quality() -> Column:
    """Return a sort key that prefers profiles with both years, then documents over censuses, then more mentions.

    The `lot` field is a deterministic tiebreaker.
    """
    mention_order = "IF(census_year IS NULL, 'document', 'census') || lpad(string(lone_no), 19, '0')"
    tiebreaker = f"coalesce({mention_order}, md5(to_json(struct({', '.join(_PROFILE_COLUMNS)}))))"
    return expr(
        f"struct(birth_year + death_year IS NOT NULL, census_year IS NULL, uses, {tiebreaker} AS lot)"
    )


def _best_profile_value(column: str) -> Column:
    """Aggregate `column` to its value in the highest-quality profile where it is not null."""
    return max_by(column, when(isnotnull(column), _profile_quality()))


def _attach_incomplete_profiles(
    profiles: DataFrame, components: DataFrame
) -> DataFrame:
    """Add unlinked profiles missing one of `_MATCH_FIELDS` to `components`, if exactly one person matches the rest.

    Each complete profile emits one partial key per field, with that field masked. Partial keys are aggregated and
    then looked up, which avoids a pairwise comparison of profiles with the same name.
    """
    profile_years = profiles.withColumn(
        "year", expr("explode_outer(array_compact(array(birth_year, -death_year)))")
    )
    profile_years = profile_years.withColumn(
        "lacking", sum(isnull(field).cast("int") for field in _MATCH_FIELDS)
    )

    def build_partial_key(masked_field: str | None = None) -> str:
        *names, year = (
            "NULL" if field == masked_field else field for field in _MATCH_FIELDS
        )
        return (
            f"struct(array({', '.join(names)}) AS names, coalesce({year}, 0L) AS year)"
        )

    incomplete = staged(
        profile_years.filter("lacking = 1")
        .join(components, "profile", "left_anti")
        .selectExpr(
            "profile", *_PROFILE_COLUMNS, f"inline(array({build_partial_key()}))"
        )
    )
    complete = profile_years.filter("lacking = 0")
    known_values = {
        f"known_{column}": _best_profile_value(column)
        for column in ("maiden_key", "birth_year", "death_year")
    }
    unique_owner = expr("IF(min(owner) = max(owner), min(owner), NULL) AS owner")
    # Names with no place are added to the Bloom filter again with a null year, for the name frequency check.
    names_without_place = incomplete.filter("place_key IS NULL").selectExpr(
        "names", "NULL"
    )
    key_filter = BloomFilter(
        incomplete.select("names", "year").union(names_without_place)
    )
    unambiguous_keys = (
        complete.select(
            *profiles.columns,
            expr(f"inline(array({', '.join(map(build_partial_key, _MATCH_FIELDS))}))"),
        )
        .filter(key_filter.admits("names", "year"))
        .join(components, "profile", "left")
        .withColumn("owner", coalesce("component", "profile"))
        .groupBy("names", "year")
        .agg(unique_owner, *alias_columns(**known_values))
        .filter("owner IS NOT NULL")
    )
    common_names = (
        complete.selectExpr(f"inline(array({build_partial_key('place_key')}))")
        .filter(expr("year > 0") & key_filter.admits("names", lit(None)))
        .groupBy("names")
        .agg(*alias_expressions(bearers="count(DISTINCT year)"))
        .filter(f"bearers > {MAX_NAME_FREQUENCY_ACROSS_PLACES}")
    )
    year_gap = "greatest(abs(birth_year - known_birth_year), abs(death_year - known_death_year))"
    attached = (
        salted_join(
            incomplete,
            unambiguous_keys.join(common_names, "names", "left_anti"),
            ["names", "year"],
        )
        .filter(
            f"({year_gap} > {DOCUMENT_YEAR_TOLERANCE} OR levenshtein(maiden_key, known_maiden_key, 1) < 0) IS NOT TRUE"
        )
        .filter(
            "(census_year BETWEEN known_birth_year AND known_death_year) IS NOT FALSE"
        )
        .groupBy("profile")
        .agg(unique_owner)
        .filter("owner IS NOT NULL")
        .selectExpr("explode(array(profile, owner)) AS profile", "owner AS component")
    )
    return components.union(attached).distinct()


def _resolve_persons(
    profiles: DataFrame, components: DataFrame, person_ids: DataFrame
) -> DataFrame:
    """Return the `digest` and person attributes of each profile whose person may have multiple mentions.

    Components are split by maiden name, because a mention without one can link two married women with the same name.
    """
    members = staged(
        profiles.filter(
            expr("uses > 1")
            | BloomFilter(components.select("profile")).admits("profile")
        )
        .drop("record_no")
        .join(components, "profile", "left")
        .filter("uses > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "profile"))
    )
    with_maiden_name = members.filter("maiden_key IS NOT NULL")
    with_maiden_name = with_group_totals(
        with_maiden_name, ["component"], usual_maiden=_best_profile_value("maiden_key")
    ).selectExpr(
        *members.columns,
        "IF(levenshtein(maiden_key, usual_maiden, 1) < 0, maiden_key, '') AS other_maiden",
    )
    split_members = staged(with_maiden_name).unionByName(
        members.filter("maiden_key IS NULL").withColumn("other_maiden", lit(""))
    )
    person_key = ["component", "other_maiden"]
    person_aggs = {
        "person_no": F.min("profile"),
        "person_mentions": F.sum("uses"),
        "person_birth_year": _best_profile_value("birth_year"),
        "person_death_year": _best_profile_value("death_year"),
    }
    persons, person_count = stage_with_count(
        split_members.groupBy(*person_key).agg(*alias_columns(**person_aggs))
    )
    candidate_ids = person_ids.filter(
        BloomFilter(persons.select("person_no"), person_count).admits("person_no")
    )
    persons = persons.join(candidate_ids.dropDuplicates(["person_no"]), "person_no")
    digests = split_members.select(*person_key, _profile_digest().alias("digest"))
    return salted_join(digests, persons, person_key).select(
        "digest", "person_id", *person_aggs
    )


def _explode_surnames(profiles: DataFrame) -> DataFrame:
    """Emit one row per distinct surname of each profile, so that maiden names are matched too."""
    surnames = expr("array_distinct(array(last_key, ifnull(maiden_key, last_key)))")
    return profiles.withColumn("surname", explode(surnames))


def _same_lifespan_edges(profiles: DataFrame) -> DataFrame:
    """Return edges between profiles with the same rare name, birth year and death year, regardless of place."""
    name_cols = ["first_key", "surname"]
    year_cols = ["birth_year", "death_year"]
    dated = _explode_surnames(
        profiles.filter("birth_year + death_year IS NOT NULL")
    ).select("profile", *name_cols, *year_cols)
    lifespans = staged(
        dated.groupBy(*name_cols, *year_cols).agg(
            *alias_expressions(first="IF(count(*) > 1, min(profile), NULL)")
        )
    )
    common_names = (
        lifespans.groupBy(*name_cols)
        .count()
        .filter(f"count > {MAX_NAME_FREQUENCY_ACROSS_PLACES}")
    )
    shared = lifespans.filter("first IS NOT NULL")
    candidates = dated.filter(
        BloomFilter(shared.select(*name_cols, *year_cols)).admits(
            *name_cols, *year_cols
        )
    )
    rare_name_lifespans = shared.join(common_names, name_cols, "left_anti")
    return column_salted_join(
        candidates, rare_name_lifespans, [*name_cols, *year_cols], "profile"
    ).select("profile", "first")


def _best_match_edges(profiles: DataFrame, profile_count: int) -> DataFrame:
    """Link each profile (`_a`) to the higher-quality match (`_b`) in the same place with the closest years."""
    events = (
        _explode_surnames(profiles.filter("place_key IS NOT NULL"))
        .selectExpr(
            "*", "stack(2, true, birth_year, false, death_year) AS (is_birth, year)"
        )
        .filter("year IS NOT NULL")
        .withColumn(
            "slack",
            expr(
                f"IF(census_year IS NULL, {DOCUMENT_YEAR_TOLERANCE}, {CENSUS_YEAR_TOLERANCE})"
            ),
        )
    )

    block_key = xxhash64("place_key", "first_key", "surname", "is_birth", "era")
    year_buckets = f"explode(sequence((year - slack) DIV {_YEAR_BUCKET_SIZE}, (year + slack) DIV {_YEAR_BUCKET_SIZE})) AS era"
    probes = events.filter("is_birth OR birth_year IS NULL").selectExpr(
        "*", year_buckets, "true AS seeks"
    )
    candidates = events.selectExpr(
        "*", f"year DIV {_YEAR_BUCKET_SIZE} AS era", "false AS seeks"
    )
    # Most blocks hold a single profile. Find the shared ones by a 32-bit hash; a collision only keeps an extra block.
    shared_blocks = (
        probes.union(candidates)
        .groupBy(F.hash(block_key).alias("block"))
        .agg(
            expr("min(profile) < max(profile) AND min(seeks) < max(seeks) AS is_shared")
        )
        .filter("is_shared")
    )
    in_shared_block = BloomFilter(
        shared_blocks.select("block"), profile_count // 2
    ).admits(F.hash(block_key))

    def prepare_join_side(df: DataFrame, suffix: str) -> DataFrame:
        compare_cols = (
            "first_key",
            "surname",
            "maiden_key",
            "birth_year",
            "death_year",
            "census_year",
            "slack",
        )
        derived_cols = alias_columns(
            block=block_key,
            standing=_profile_quality().withField(
                "lot", unhex(_profile_quality()["lot"])
            ),
        )
        return add_column_suffix(
            df.filter(in_shared_block).select(
                "profile", "record_no", *compare_cols, *derived_cols
            ),
            suffix,
            ["block"],
        )

    year_gap = "coalesce(abs(birth_year_a - birth_year_b), 0) + coalesce(abs(death_year_a - death_year_b), 0)"
    return (
        block_join(
            prepare_join_side(probes, "_a"),
            prepare_join_side(candidates, "_b").hint("merge"),
            ["block"],
        )
        .filter(
            f"standing_b > standing_a AND record_no_a != record_no_b AND {year_gap} <= slack_a"
        )
        .filter(
            "(census_year_a > death_year_b OR maiden_key_a != maiden_key_b) IS NOT TRUE"
        )
        .filter("(first_key_a != first_key_b OR surname_a != surname_b) IS NOT TRUE")
        .groupBy("profile_a")
        .agg(*alias_expressions(best=f"max_by(profile_b, (-({year_gap}), standing_b))"))
    )
