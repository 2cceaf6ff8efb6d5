import string
from collections import Counter, defaultdict
from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support.plans import get_formatted_plan
from waystone.llm import queries, tokenizing
from waystone.llm.packing import (
    HarmonicClasses,
    pack_documents,
    pad_sequences,
    explode_pieces,
)
from waystone.llm.tokenizing import DocumentEncoder, ids_to_bytes


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return queries.load_document_encoder(tokenizer_dir)


@pytest.fixture(scope="module")
def plain_ids(tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{queries.TOKENIZER_FILE}")
    return lambda text: ids_to_bytes(
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
    )


@given(
    text=st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from(" ~\n'sΣ́")))
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, text):
    assert encoder.encode(text.encode()) == plain_ids(text)


def test_cache_eviction_does_not_change_token_ids(
    tokenizer_dir, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 8)
    assert queries.load_document_encoder(tokenizer_dir).encode(
        generate_text(0, 300, 40).encode()
    ) == plain_ids(generate_text(0, 300, 40))


def test_word_is_cached_once_regardless_of_case_and_punctuation(
    tokenizer_dir, plain_ids
):
    encoder = queries.load_document_encoder(tokenizer_dir)
    text = "Krzyż krzyż, KRZYŻ. (krzyż) krzyż11"
    assert encoder.encode(text.encode()) == plain_ids(text)
    assert {word.decode() for word in encoder._remembered} == {
        "krzyż",
        ",",
        ".",
        "(",
        ")",
        "1",
    }


def test_characters_encode_correctly_next_to_letters_digits_and_punctuation(
    encoder, plain_ids
):
    texts = [
        f"{c} J{c}s {c}{c}. .{c}, 1{c}2 {c}\u030c {c}<|endoftext|>{c}"
        for c in map(chr, range(0x530))
    ]
    assert list(encoder.encode_all(pa.array(texts))) == list(map(plain_ids, texts))


@given(texts=st.lists(st.none() | st.text(string.printable + "ÉßŁİıЖΣ\u0301\u00a0")))
def test_slice_and_batch_sizes_do_not_change_token_ids(encoder, plain_ids, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokenizing, "SLICE_BYTES", 20)
        patch.setattr(tokenizing, "WORDS_PER_CALL", 3)
        patch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 8)
        assert list(encoder.encode_all(pa.array(texts, pa.string()))) == list(
            map(plain_ids, texts)
        )


def test_invalid_utf8_is_decoded_as_replacement_characters(encoder, plain_ids):
    # Synthetic text containing invalid UTF-8 bytes.
    text = b"Fine, bro\xffken \xc3 \xc1\x81 words."
    assert encoder.encode(text) == plain_ids(text.decode(errors="replace"))


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
        lambda tokenizer: setattr(tokenizer.model, "end_of_word_suffix", ""),
        lambda tokenizer: tokenizer.add_special_tokens(["[MASK]"]),
    ],
    ids=["case", "splitting", "suffix", "special token"],
)
def test_encoder_respects_custom_tokenizer_config(tokenizer_dir, tmp_path, change):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{queries.TOKENIZER_FILE}")
    text = "The [MASK] of 1905, Restored."
    change(tokenizer)
    tokenizer.save(f"{tmp_path}/changed.json")
    encoder = DocumentEncoder(f"{tmp_path}/changed.json", 2, by_word=True)
    assert encoder.encode(text.encode()) == ids_to_bytes(
        tokenizer.encode(text).ids + [2]
    )


def test_whitespace_preserving_tokenizer_encodes_full_text(tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    text = "two  spaces\n and more"
    assert DocumentEncoder(path, 9).encode(text.encode()) == ids_to_bytes(
        Tokenizer.from_file(path).encode(text).ids + [9]
    )


@given(length=st.integers(1, 20_000), max_waste=st.sampled_from([0, 0.02, 1]))
def test_splits_cover_document_and_respect_max_waste(length, max_waste):
    classes = HarmonicClasses(max_waste=max_waste)
    starts, stops = zip(*classes.cuts(length))
    assert (0, *stops) == (*starts, length)
    sizes = [stop - start for start, stop in zip(starts, stops)]
    assert (
        sum(4096 // classes.of(n) - n for n in sizes if classes.of(n) < classes.count)
        <= max_waste * length
    )
    assert max_waste < 1 or len(sizes) == -(-length // 4096)


def test_size_class_determines_documents_per_sequence(spark, encoder):
    lengths = [7, 5, 4, 6, 4, 12, 4, 2, 5]
    docs = create_documents_df(
        spark, [(doc_id, "a " * (length - 1)) for doc_id, length in enumerate(lengths)]
    ).coalesce(1)
    sequences_df = pack_documents(
        docs, encoder, HarmonicClasses(capacity=12, count=4, max_waste=1)
    )
    packed = [
        (row.size_class, [piece.doc_id for piece in row.pieces])
        for row in sequences_df.collect()
    ]
    assert packed == [(1, [0]), (2, [1, 3]), (1, [5]), (3, [2, 4, 6]), (4, [7, 8])]
    assert "Exchange" not in get_formatted_plan(sequences_df)


def test_padded_sequences_have_fixed_length_and_piece_boundaries(
    spark, encoder, plain_ids
):
    docs = create_documents_df(spark, [(1, "a a a a"), (None, "b b b b b")]).coalesce(1)
    sequences_df = pack_documents(
        docs, encoder, HarmonicClasses(capacity=14, count=4, max_waste=1)
    )
    (row,) = pad_sequences(sequences_df, pad_id=70_000, capacity=14).collect()
    assert row.ids == plain_ids("a a a a") + plain_ids("b b b b b") + ids_to_bytes(
        [70_000] * 3
    )
    assert (row.boundaries, row.doc_ids) == ([0, 5, 11], [1, None])
    with pytest.raises(SparkRuntimeException, match="longer than 8 tokens"):
        pad_sequences(sequences_df, pad_id=0, capacity=8).collect()


def test_packing_preserves_tokens_of_edge_case_rows(
    odd_documents, no_documents, encoder, plain_ids
):
    pieces = explode_pieces(
        pack_documents(odd_documents.repartition(3), encoder)
    ).collect()
    packed = Counter(
        (p.doc_id, p.start + i, bytes(p.ids[4 * i : 4 * i + 4]))
        for p in pieces
        for i in range(p.length)
    )
    encoded = [(doc_id, plain_ids(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert packed == Counter(
        (doc_id, i // 4, ids[i : i + 4])
        for doc_id, ids in encoded
        for i in range(0, len(ids), 4)
    )
    assert explode_pieces(pack_documents(no_documents, encoder)).count() == 0


def test_packing_is_lossless_with_little_padding_on_sample_data(
    spark, sample_dir, sample_rows, plain_ids
):
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in queries.packed_pieces(spark, sample_dir).collect():
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)
    for doc_id, text in sample_rows:
        ids, start = plain_ids(text), 0
        for piece in sorted(by_document[doc_id], key=lambda piece: piece.start):
            piece_ids = ids[4 * start : 4 * (start + piece.length)]
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (
                start,
                len(ids) // 4,
                crc32(piece_ids),
            )
            start += piece.length
        assert 4 * start == len(ids)
    total_tokens = 0
    for pieces in by_sequence.values():
        ends = sorted(piece.offset + piece.length for piece in pieces)
        assert (
            sorted(piece.offset for piece in pieces) == [0, *ends[:-1]]
            and ends[-1] <= 4096
        )
        assert pieces[0].size_class in (len(pieces), 32)
        total_tokens += ends[-1]
    assert total_tokens / (4096 * len(by_sequence)) > 0.99
