"""Detect the licence of every file in a directory tree, using only built-in Spark functions.

Passages are matched to licence templates by the cosine similarity of their unigram and bigram TF-IDF vectors. The
dot product is sparse: a passage is only compared with templates that share a term with it. A header repeated across
files is scored once. A file that declares no licence inherits one from the nearest ancestor directory containing a
recognised licence file.

By the Cauchy-Schwarz inequality, the similarity is at most the norm of the template's unit vector restricted to the
terms in the passage. Files and passages are pruned only when this upper bound rules out a match.

Full texts are scanned in place and never staged. Only texts shared by several files are shuffled, to deduplicate them.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_intersect,
    array_position,
    array_remove,
    array_union,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    flatten,
    from_json,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    md5,
    min_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
)

from waystone.functions.text import sql_literal
from waystone.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from waystone.operators.columns import computed_once, alias_columns
from waystone.operators.sieve import BloomFilter
from waystone.operators.skew import column_salted_join
from waystone.sources.scratch import staged, stage_with_count

LICENSE_FILE_PATTERN = r"(?i)^(\w+-)?((un)?licen[sc]e|copying|copyright)([-_][\w-]+(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
# Maximum gap, in lines, between template-matching lines of the same header. The header itself can be any length.
MAX_PLAIN_LINES = 2

_COPYRIGHT_HOLDER_PATTERN = (
    r"(?m)copyright\s*(\(c\)|©|\d{4}).*?(?=all rights reserved|licensed |released |$)"
)
_WORD_PATTERN = r"[\p{L}\p{N}]+(?:\.\p{N}+)?"
_BIGRAMS_EXPR = (
    "array_compact(transform(words, (word, i) -> concat(word, ' ', get(words, i + 1))))"
)
_TEMPLATE_FEATURES_SCHEMA = "STRUCT<length INT, terms ARRAY<STRING>, weights ARRAY<DOUBLE>, cues ARRAY<STRING>, marks ARRAY<STRING>>"
_DECIMALS = 6


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Detect the licence of each file in a DataFrame with `doc_id`, `path` and `text` columns.

    Returns `doc_id`, `path`, `license`, the cosine `similarity`, the `declared_in` path, and the `origin`:
    `license_file`, `header`, `inherited` or `none`. Headers are detected regardless of position, text length or line
    wrapping. If a file or directory has several matches, any licence takes precedence over "All rights reserved",
    then the highest similarity wins, with ties broken by name. `templates` are (licence, text) pairs and are broadcast.

    A null or empty text declares no licence, and a null path inherits none. Rows with the same id and path (null-safe)
    are treated as one file and get the same result. Other columns are ignored. Empty input produces empty output.
    """
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    files = files.select(
        struct("doc_id", "path").alias("file"),
        F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias(
            "directory"
        ),
        try_element_at(path_parts, lit(-1))
        .rlike(LICENSE_FILE_PATTERN)
        .eqNullSafe(True)
        .alias("is_license_file"),
        "text",
    )
    # Minimum sum of a template's squared weights that a passage must share to match, allowing for rounding.
    min_shared_weight = max(min_similarity - 10**-_DECIMALS, 0) ** 2
    template_features = _build_template_features(
        files.sparkSession, templates, min_shared_weight
    )
    candidates, candidate_count = stage_with_count(
        _filter_candidate_files(files, template_features, min_shared_weight)
    )
    texts = _with_content_hash(
        files.filter(
            BloomFilter(candidates.select("file"), candidate_count).admits("file")
        )
    )
    headers = _candidate_headers(
        _deduplicate_content(texts, candidates, candidate_count),
        template_features,
        min_shared_weight,
    )
    license_texts = (
        texts.filter("is_license_file").select("content", "plain").distinct()
    )
    paragraphs = license_texts.select(
        "content",
        explode(array_append(split("plain", r"\n\s*\n"), col("plain"))).alias(
            "passage"
        ),
    )
    passages = staged(
        headers.unionByName(paragraphs).withColumn("key", unhex(md5("passage")))
    )
    matches = match_templates(
        passages.select("key", "passage").distinct(), templates, min_similarity
    )
    content_matches = column_salted_join(
        passages.drop("passage"), matches, ["key"], "content"
    )
    content_matches = (
        content_matches.groupBy("content")
        .agg(_best_match_agg().alias("best"))
        .select("content", "best.*")
    )
    declared = staged(
        column_salted_join(candidates, content_matches, ["content"], "file")
        .withColumn("declared_in", col("file.path"))
        .groupBy("file", "directory", "is_license_file")
        .agg(_best_match_agg("declared_in").alias("own"))
    )

    file_tree = staged(files.select("file", "directory"))
    inherited = _inherited_licenses(
        file_tree, declared.filter("is_license_file").select("directory", "own.*")
    )
    return (
        column_salted_join(file_tree, inherited, ["directory"], "file", "left")
        .join(declared.drop("directory"), "file", "left")
        .selectExpr(
            "file.*",
            *(
                f"coalesce(own, inherited).{name} AS {name}"
                for name in ("license", "similarity", "declared_in")
            ),
            """CASE WHEN is_license_file THEN 'license_file' WHEN own IS NOT NULL THEN 'header'
                    WHEN inherited IS NOT NULL THEN 'inherited' ELSE 'none' END AS origin""",
        )
    )


def match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return `key`, `license` and `similarity` for the best match of each `passage` that reaches `min_similarity`.

    Each passage must have a unique `key`. Term weights are (1 + ln tf) * (1 + ln((1 + N) / (1 + df))), where N is
    the number of templates and df is the number of templates containing the term.
    """
    template_terms = staged(_template_term_counts(passages.sparkSession, templates))
    postings = _unit_vectors(template_terms, template_terms, len(templates)).selectExpr(
        "term", "key AS template", "license", "weight AS known_weight"
    )
    return (
        _unit_vectors(_term_counts(passages, "key"), template_terms, len(templates))
        .join(broadcast(postings), "term")
        .groupBy("key", "template", "license")
        .agg(expr(f"round(sum(weight * known_weight), {_DECIMALS}) AS similarity"))
        .filter(col("similarity") >= min_similarity)
        .groupBy("key")
        .agg(_best_match_agg().alias("best"))
        .select("key", "best.*")
    )


def _best_match_agg(*extra_columns: str) -> Column:
    """Build an aggregate that selects the best `license` with its `similarity` and `extra_columns`."""
    sort_key = struct(
        col("license") == ALL_RIGHTS_RESERVED,
        -col("similarity"),
        "license",
        *extra_columns,
    )
    return min_by(struct("license", "similarity", *extra_columns), sort_key)


def _build_template_features(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_shared_weight: float
) -> list[dict]:
    """Compute each template's `length` in words, `terms`, unit-vector `weights` and prefilters (`cues`, `marks`)."""
    template_terms = _template_term_counts(spark, templates)
    vectors = defaultdict(dict)
    lengths = Counter()
    doc_frequencies = Counter()
    for row in _unit_vectors(template_terms, template_terms, len(templates)).collect():
        vectors[row.key][row.term] = row.weight
        lengths[row.key] += 0 if " " in row.term else row["count"]
        doc_frequencies[row.term] += 1
    return [
        {"length": lengths[key], "terms": [*vector], "weights": [*vector.values()]}
        | {
            "cues": _select_prefilter_words(vector, doc_frequencies, min_shared_weight),
            "marks": _select_prefilter_terms(vector, min_shared_weight),
        }
        for key, vector in vectors.items()
    ]


def _select_prefilter_terms(
    vector: dict[str, float], min_shared_weight: float
) -> list[str]:
    """Select terms, mostly bigrams, such that every match contains at least one.

    The shorter terms that are left out have too little combined weight to produce a match.
    """
    terms = sorted(vector, key=lambda term: (len(term), vector[term], term))
    return [
        term
        for term, total in zip(terms, accumulate(vector[term] ** 2 for term in terms))
        if total >= min_shared_weight
    ]


def _build_membership_predicate(template_features: Iterable[dict], field: str) -> str:
    """Build a SQL lambda that checks whether a term is in `field` of any template.

    Spark hashes the IN list once rather than per row.
    """
    terms = {"", *(term for template in template_features for term in template[field])}
    return f"term -> term IN ({', '.join(map(sql_literal, sorted(terms)))})"


def _select_prefilter_words(
    vector: dict[str, float], doc_frequencies: Counter, min_shared_weight: float
) -> list[str]:
    """Select words such that every match contains at least one.

    Terms without these words have too little combined weight to produce a match. Each term is represented by its
    most selective word: the longest, with ties going to the one that appears in the fewest templates.
    """
    squared_weights = Counter()
    for term, weight in vector.items():
        squared_weights[
            max((len(word), -doc_frequencies[word], word) for word in term.split(" "))
        ] += (weight**2)
    ranked_words = sorted(squared_weights)
    cumulative_weights = accumulate(
        squared_weights[word_key] for word_key in ranked_words
    )
    return [
        word
        for (*_, word), total in zip(ranked_words, cumulative_weights)
        if total >= min_shared_weight
    ]


def _with_content_hash(files: DataFrame) -> DataFrame:
    """Replace `text` with the normalised text (`plain`) and its hash (`content`)."""
    normalized = computed_once(files, plain=_normalize_text(col("text"))).drop("text")
    return normalized.withColumn("content", unhex(md5("plain")))


def _filter_candidate_files(
    files: DataFrame, template_features: list[dict], min_shared_weight: float
) -> DataFrame:
    """Keep files that could match a template, replacing their text with its `content` hash."""
    tokenized = computed_once(_with_content_hash(files), words=_words(col("plain")))
    prefiltered = tokenized.filter(
        f"exists(words, {_build_membership_predicate(template_features, 'cues')})"
    )
    prefiltered = computed_once(
        prefiltered, known=expr(_build_known_terms_sql(template_features))
    )
    candidates = _with_candidate_templates(
        prefiltered, template_features, min_shared_weight
    ).filter("is_license_file OR size(possible) > 0")
    return candidates.select("file", "directory", "is_license_file", "content")


def _deduplicate_content(
    texts: DataFrame, candidates: DataFrame, candidate_count: int
) -> DataFrame:
    """Return one row per `content` hash, with its `plain` text."""
    duplicate_hashes = (
        candidates.groupBy("content").count().filter("count > 1").select("content")
    )
    may_be_duplicate = BloomFilter(duplicate_hashes, candidate_count).admits("content")
    texts = texts.select("content", "plain")
    # Duplicates within a partition are dropped before the shuffle.
    return texts.filter(~may_be_duplicate).union(
        texts.filter(may_be_duplicate).dropDuplicates(["content"])
    )


def _build_known_terms_sql(template_features: list[dict]) -> str:
    """Build SQL for the distinct unigrams and bigrams of `words` that appear in any template."""
    return f"array_distinct(filter(concat(words, {_BIGRAMS_EXPR}), {_build_membership_predicate(template_features, 'terms')}))"


def _with_candidate_templates(
    files: DataFrame, template_features: list[dict], min_shared_weight: float
) -> DataFrame:
    """Add a `possible` column with the templates each file could match, given its `known` terms."""

    def is_candidate(template: Column) -> Column:
        shared_weight = _shared(
            _term_positions(array_intersect(template["terms"], "known"), template),
            template,
        )
        return arrays_overlap(template["marks"], "marks") & (
            shared_weight >= min_shared_weight
        )

    with_prefilter_terms = computed_once(
        files,
        marks=expr(
            f"filter(known, {_build_membership_predicate(template_features, 'marks')})"
        ),
    )
    candidate_templates = F.filter(
        from_json(
            lit(json.dumps(template_features)), f"ARRAY<{_TEMPLATE_FEATURES_SCHEMA}>"
        ),
        is_candidate,
    )
    return computed_once(
        with_prefilter_terms, possible=when(size("marks") > 0, candidate_templates)
    )


def _term_positions(terms: Column, template: Column) -> Column:
    """Return each term's 1-based position in the template's term list, or 0 if absent."""
    return transform(
        terms, lambda term: array_position(template["terms"], term).cast("int")
    )


def _shared(positions: Column, template: Column) -> Column:
    """Sum the template's squared weights at the given positions, counting each position once."""
    matched_positions = array_remove(array_distinct(positions), 0)
    return aggregate(
        matched_positions,
        lit(0.0),
        lambda acc, position: acc + template["weights"][position - 1] ** 2,
    )


def _candidate_headers(
    texts: DataFrame, template_features: list[dict], min_shared_weight: float
) -> DataFrame:
    """Extract each `passage` of consecutive lines that could match a template, skipping lines without words."""
    with_lines = computed_once(
        texts,
        lines=F.filter(split("plain", "\n"), lambda line: line.rlike(_WORD_PATTERN)),
    )
    with_lines = computed_once(
        with_lines.drop("plain"), line_words=transform("lines", _words)
    )
    boundary_bigram_sql = (
        "nvl(concat(element_at(words, -1), ' ', get(line_words, line + 1)[0]), '')"
    )
    line_features = {
        "line_terms": f"transform(line_words, words -> {_build_known_terms_sql(template_features)})",
        "joints": f"transform(line_words, (words, line) -> {boundary_bigram_sql})",
        "line_of": "flatten(transform(line_words, (words, line) -> array_repeat(line, size(words))))",
    }
    with_lines = computed_once(
        with_lines, **{name: expr(sql) for name, sql in line_features.items()}
    )
    line_starts_sql = "filter(sequence(0, size(line_of)), i -> NOT get(line_of, i) <=> get(line_of, i - 1))"
    with_lines = computed_once(
        with_lines,
        starts=expr(line_starts_sql),
        known=array_union(flatten("line_terms"), "joints"),
    )
    template = col("wording")
    candidate_pairs = computed_once(
        _with_candidate_templates(
            with_lines, template_features, min_shared_weight
        ).withColumn("wording", explode("possible")),
        line_places=transform(
            "line_terms", lambda terms: _term_positions(terms, template)
        ),
        joint_places=_term_positions(col("joints"), template),
    )

    def may_match(span: Column) -> Column:
        # Access lines by index, since a slice inside a lambda would first copy all of the file's lines.
        line_indices = sequence(span["head"], span["tail"])
        boundary_positions = transform(
            line_indices,
            lambda n: when(n < span["tail"], col("joint_places")[n]).otherwise(0),
        )
        positions = concat(
            flatten(transform(line_indices, lambda n: col("line_places")[n])),
            boundary_positions,
        )
        return _shared(positions, template) >= min_shared_weight

    spans = computed_once(
        _with_candidate_spans(candidate_pairs), kept=F.filter("runs", may_match)
    )
    spans = spans.select("content", "lines", inline("kept"))
    return spans.selectExpr(
        "content",
        r"array_join(slice(lines, head + 1, tail - head + 1), '\n') AS passage",
    )


def _with_candidate_spans(files: DataFrame) -> DataFrame:
    """Add a `runs` column with the line spans (`head` to `tail`) that could match the template in `wording`.

    Candidates are all spans that the template or part of it could wrap across, including single lines, plus spans of
    any length that keep matching its bigrams. A span never starts or ends on a line with no template words, since
    dropping that line increases similarity, and every span contains a prefilter word (`cues`).

    `line_of` maps each word to its line. `starts` holds each line's first word offset, followed by the total word
    count. `line_terms` holds each line's known terms, and `joints` the bigram that crosses into the next line.
    """
    has_term_sql, has_prefilter_word_sql = (
        f"transform(line_terms, own -> arrays_overlap(own, wording.{name}))"
        for name in ("terms", "cues")
    )
    bigram_lines_sql = """filter(sequence(0, size(lines) - 1), n -> joint_places[n] > 0 OR get(joint_places, n - 1) > 0
        OR exists(line_places[n], place -> place > 0 AND contains(get(wording.terms, place - 1), ' ')))"""
    flagged = computed_once(
        files,
        sharing=expr(has_term_sql),
        cued=expr(has_prefilter_word_sql),
        quoting=expr(bigram_lines_sql),
    )
    # A span is longest when the template starts at the last word of a line.
    max_end_line_sql = (
        "line_of[least(starts[head + 1] + wording.length - 1, size(line_of)) - 1]"
    )
    span_sql = "named_struct('head', head, 'tail', tail)"
    wrapped_spans_sql = f"""flatten(transform(
        filter(sequence(0, size(lines) - 1), head -> sharing[head]),
        head -> transform(filter(sequence(head, {max_end_line_sql}), tail -> sharing[tail]), tail -> {span_sql})))"""
    starts_sql, ends_sql = (
        f"filter(quoting, (n, i) -> coalesce(abs(get(quoting, i {sign} 1) - n) > {MAX_PLAIN_LINES + 1}, true))"
        for sign in "-+"
    )
    all_spans_sql = f"concat({wrapped_spans_sql}, zip_with({starts_sql}, {ends_sql}, (head, tail) -> {span_sql}))"
    return flagged.withColumn(
        "runs",
        expr(
            f"filter({all_spans_sql}, r -> exists(sequence(r.head, r.tail), n -> cued[n]))"
        ),
    )


def _template_term_counts(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    licenses, template_texts = zip(*templates)
    template_table = pa.table(
        {"key": range(len(templates)), "license": licenses, "passage": template_texts}
    )
    return _term_counts(spark.createDataFrame(template_table), "key", "license")


def _unit_vectors(
    counts: DataFrame, template_terms: DataFrame, template_count: int
) -> DataFrame:
    doc_frequencies = template_terms.groupBy("term").agg(
        count("key").alias("templates")
    )
    idf = 1 + log((1 + template_count) / (1 + coalesce("templates", lit(0))))
    weighted = counts.join(broadcast(doc_frequencies), "term", "left").withColumn(
        "w", (1 + log("count")) * idf
    )
    return weighted.withColumn(
        "weight", expr("w / sqrt(sum(w * w) OVER (PARTITION BY key))")
    )


def _term_counts(passages: DataFrame, *keys: str) -> DataFrame:
    """Count unigrams and bigrams, ignoring case, punctuation and copyright holder names."""
    tokenized = computed_once(passages, words=_words(_normalize_text(col("passage"))))
    return (
        tokenized.selectExpr(*keys, f"explode(concat(words, {_BIGRAMS_EXPR})) AS term")
        .groupBy(*keys, "term")
        .count()
    )


def _normalize_text(text: Column) -> Column:
    return regexp_replace(
        replace(lower(text), lit("licence"), lit("license")),
        _COPYRIGHT_HOLDER_PATTERN,
        "",
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _inherited_licenses(file_tree: DataFrame, license_files: DataFrame) -> DataFrame:
    """Resolve each `directory`'s `inherited` licence from the deepest licensed directory on its path."""
    licensed_dirs = license_files.groupBy(col("directory").alias("ancestor")).agg(
        _best_match_agg("declared_in").alias("offer")
    )
    ancestors_sql = (
        "transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))"
    )
    directories = (
        file_tree.select("directory").filter("directory IS NOT NULL").distinct()
    )
    ancestors = directories.select(
        "directory", *alias_columns(ancestor=explode(expr(ancestors_sql)))
    )
    ancestor_licenses = column_salted_join(
        ancestors, licensed_dirs, ["ancestor"], "directory"
    )
    return ancestor_licenses.groupBy("directory").agg(
        max_by("offer", size("ancestor")).alias("inherited")
    )
