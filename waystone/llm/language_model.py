"""Score document fluency with an n-gram model trained on the corpus itself, to identify low-quality text.

The model retains every training n-gram, so it grows with the corpus and is never materialized on one node.
Instead, each block of documents fetches only the part of the automaton it needs:

1. Texts are tokenized and staged in blocks of a few megabytes, which are never shuffled again.
2. Each block sends its distinct n-grams and their local training counts to shards, partitioned by hash.
3. Each shard aggregates the counts and returns the totals to the requesting blocks.
4. Each block builds its automaton from the totals and scores its documents.

This avoids skew: a block emits each n-gram once regardless of frequency, and a common word's continuations are
spread across all shards. N-grams are keyed by a 62-bit hash, so with a trillion n-grams, one in five million
collides and shares a count.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, monotonically_increasing_id

from waystone.llm import compact
from waystone.llm.automaton import END_TOKEN, BackoffAutomaton, Ngrams
from waystone.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    run_starts,
    iter_text_slices,
)
from waystone.operators.columns import alias_columns
from waystone.operators.skew import get_shuffle_partitions
from waystone.sources.scratch import stage_bucketed, stage_with_metrics

# Additive smoothing constant, applied to every word and to a single out-of-vocabulary token.
PSEUDO_COUNT = 0.5

_BLOCKS_SCHEMA = "doc_ids array<bigint>, trains array<boolean>, stream binary, word_hashes binary, tokens long, trained long"
_COUNT_REQUESTS_SCHEMA = "block long, shard long, size long, keys binary, counts binary"
_COUNT_RESPONSES_SCHEMA = "block long, shard long, totals binary, known_words long"
_SCORES_SCHEMA = "doc_id long, trains boolean, n_tokens long, n_known long, base_score double, score double"


def score_documents(
    documents: DataFrame,
    trains: Column,
    order: int = 2,
    prior: float = 200.0,
    *,
    block_bytes: int = 6_000_000,
    ngrams_per_shard: int = 2_000_000,
) -> DataFrame:
    """Train an n-gram model on rows where `trains` is true, then score all rows.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Returns
    `doc_id`, `trains`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, the log10 probabilities
    `base_score` (unigram model) and `score` (backoff automaton), and `perplexity`.

    `prior` is the count at which a history's own observations carry the same weight as its backoff distribution.
    Each increase in `order` above 2 adds shuffle volume roughly equal to the size of the texts. `block_bytes` and
    `ngrams_per_shard` limit memory per task and do not affect the result.

    Each input row produces one output row. Null or empty texts contain only the end token, very long texts enlarge
    their block, and duplicate rows are counted separately. A null `trains` is treated as false, a null `doc_id` is
    preserved, and other columns are ignored. With no training rows, all tokens are unknown and all scores are 0.
    """
    if order < 1 or prior <= 0:
        raise ValueError("order and prior must be positive")
    texts = documents.select(
        col("doc_id").cast("bigint"), trains.eqNullSafe(True).alias("trains"), "text"
    )
    blocks = texts.mapInArrow(
        partial(_encode_blocks, block_bytes=block_bytes), _BLOCKS_SCHEMA
    )
    observation = Observation()
    blocks = blocks.withColumn("block", monotonically_increasing_id())
    blocks = blocks.observe(
        observation,
        *alias_columns(tokens=_sum_or_zero("tokens"), trained=_sum_or_zero("trained")),
    )
    blocks = stage_bucketed(blocks, "block", get_shuffle_partitions(blocks))
    corpus_metrics = observation.get

    shards = corpus_metrics["tokens"] * order // ngrams_per_shard + 1
    requests = blocks.mapInArrow(
        partial(_build_count_requests, order=order, shards=shards),
        _COUNT_REQUESTS_SCHEMA,
    )
    responses = requests.groupBy("shard").applyInArrow(
        lambda shard_requests: _aggregate_shard_counts(shard_requests),
        _COUNT_RESPONSES_SCHEMA,
    )
    responses, vocab_metrics = stage_with_metrics(
        responses, size=_sum_or_zero("known_words")
    )

    smoothed_total = corpus_metrics["trained"] + PSEUDO_COUNT * (
        vocab_metrics["size"] + 1
    )
    scores = (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(
            lambda block, block_responses: _score_block(
                block, block_responses, order, prior, smoothed_total
            ),
            _SCORES_SCHEMA,
        )
    )
    return scores.withColumns(
        {
            "train_tokens": lit(corpus_metrics["trained"]).cast("bigint"),
            "perplexity": expr("pow(10, -score / n_tokens)"),
        }
    )


def _sum_or_zero(col_name: str) -> Column:
    return coalesce(F.sum(col_name), lit(0))


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, encoded as 1-based word IDs with `END_TOKEN` before and after each document."""
    for batch in batches:
        for rows in map(
            batch.__getitem__, iter_text_slices(batch["text"], block_bytes)
        ):
            tokenized = TokenizedTexts.of(pc.ascii_lower(rows["text"]))
            stream = np.insert(
                tokenized.indices + 1, sizes_to_offsets(tokenized.counts), END_TOKEN
            )
            vocab_bytes = [
                b"",
                *tokenized.vocabulary.cast(pa.large_binary()).to_numpy(
                    zero_copy_only=False
                ),
            ]
            block = {
                "doc_ids": pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.int64())),
                "trains": [rows["trains"].to_pylist()],
                "stream": [compact.compress_indices(stream)],
                "word_hashes": [
                    np.fromiter(
                        map(xxhash.xxh64_intdigest, vocab_bytes), "<u8"
                    ).tobytes()
                ],
                "tokens": [len(stream) - 1],
                "trained": [
                    (tokenized.counts + 1)[
                        rows["trains"].to_numpy(zero_copy_only=False)
                    ].sum()
                ],
            }
            yield pa.record_batch(block)


def _decode_block(block: dict, order: int) -> tuple[np.ndarray, np.ndarray, Ngrams]:
    """Decode a block into its token stream, per-document token counts and n-grams."""
    stream = compact.decompress_indices(block["stream"])
    ngrams = Ngrams(stream, np.frombuffer(block["word_hashes"], "<u8"), order)
    return stream, np.diff(np.flatnonzero(stream == END_TOKEN)), ngrams


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Build one count request per block and shard. Each shard is a key range, so sorted keys are delta-encoded."""
    for block in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        _, doc_lengths, ngrams = _decode_block(block, order)
        keys = ngrams.keys()
        counts = ngrams.counts(np.repeat(block["trains"], doc_lengths))
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        shard_ids, sizes = np.unique((keys >> 32) * shards >> 31, return_counts=True)
        yield pa.record_batch(
            {
                "block": np.full(len(shard_ids), block["block"]),
                "shard": shard_ids,
                "size": sizes,
                "keys": compact.encode_varint_messages(
                    compact.delta_encode(keys, sizes), sizes
                ),
                "counts": compact.encode_varint_messages(counts[sort_order], sizes),
            }
        )


def _aggregate_shard_counts(requests: pa.Table) -> pa.Table:
    """Sum a shard's counts by key and return totals in request order. The first row holds its vocabulary size."""
    sizes = requests["size"].to_numpy()
    keys = compact.delta_decode(compact.decode_varint_messages(requests["keys"]), sizes)
    sort_order = np.argsort(keys, kind="stable")
    keys = keys[sort_order]
    is_first = run_starts(keys)
    key_totals = np.add.reduceat(
        compact.decode_varint_messages(requests["counts"])[sort_order],
        np.flatnonzero(is_first),
    )
    totals = np.empty_like(keys)
    totals[sort_order] = key_totals[np.cumsum(is_first) - 1]
    known_words = np.zeros_like(sizes)
    known_words[0] = np.count_nonzero(key_totals * (keys[is_first] & 1))
    response_cols = {
        "totals": compact.encode_varint_messages(totals, sizes),
        "known_words": known_words,
    }
    return pa.table(
        {"block": requests["block"], "shard": requests["shard"], **response_cols}
    )


def _score_block(
    block_table: pa.Table,
    responses: pa.Table,
    order: int,
    prior: float,
    smoothed_total: float,
) -> pa.Table:
    """Score the documents in one block."""
    (block,) = block_table.to_pylist()
    stream, doc_lengths, ngrams = _decode_block(block, order)
    sort_order = np.argsort(ngrams.keys())
    counts = np.empty_like(sort_order)
    counts[sort_order] = compact.decode_varint_messages(
        responses.sort_by("shard")["totals"]
    )
    unigram_counts = counts[: ngrams.vocabulary_size]
    unigram_probs = (unigram_counts + PSEUDO_COUNT) / smoothed_total
    automaton = BackoffAutomaton(ngrams, counts, unigram_probs, prior)

    doc_starts = sizes_to_offsets(doc_lengths)[:-1]
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "trains": block["trains"],
            "n_tokens": doc_lengths,
            "n_known": np.add.reduceat(
                (unigram_counts > 0)[stream[1:]], doc_starts, dtype=np.int64
            ),
            "base_score": np.add.reduceat(
                np.log10(unigram_probs)[stream[1:]], doc_starts
            ),
            "score": np.add.reduceat(automaton.traverse(stream), doc_starts),
        }
    )
