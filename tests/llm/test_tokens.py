import os
import zlib

import numpy as np
import pytest

from mercato.llm.packing import pack_documents, pack_pieces, place_sizes
from mercato.llm.token_files import read_token_files, write_token_files
from mercato.llm.tokens import WordEncoder
from tests.llm.texts import corpus, frame

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
HARD = [
    "Hello, WORLD! don't e-mail me@example.com",
    "0 0 0 10 1000 a0b",
    "ÉTÉ été Ångström İstanbul ẞ",
    "[CLS] text [SEP][PAD] <|endoftext|> </s> [UNK]",
    "中文字符 あ \U0001f600\U0001f468‍\U0001f469",
    "no break space\x85next​zero﻿mark\x00nul\x1cfile\x1funit",
    "tab\tnew\nline\r\nreturn\x0bvertical\x0cform",
    "w" * 300 + " " + "ü" * 200,
]


@pytest.fixture(scope="module")
def whole():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_word_by_word_equals_whole_texts(whole):
    texts = [t for _, t in corpus(6)] + HARD + [a + b for a in HARD for b in HARD]
    for text, ids in zip(texts, WordEncoder(TOKENIZER).encode(texts), strict=True):
        assert ids.tolist() == whole(text), text


def test_token_files_round_trip(spark, tmp_path, whole):
    rows = corpus(7) + [(k, t) for k, t in enumerate(HARD, -3)]
    folder = str(tmp_path / "files")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        manifest = write_token_files(frame(spark, rows), folder, TOKENIZER, end_id=2)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    start, expected = 0, []
    for i, t in sorted(rows, key=lambda r: r[0]):
        ids = [*whole(t), 2]
        expected.append((i, start, len(ids), crc(ids)))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, folder).collect())) == expected
    assert manifest.count() > 1


def test_token_files_of_repeated_missing_and_no_rows(spark, tmp_path):
    write_token_files(frame(spark, [(4, "a"), (4, "a"), (None, None)]), str(tmp_path / "odd"), TOKENIZER, end_id=2)
    assert sorted((r.start, r.doc_id, r.n_tokens) for r in read_token_files(spark, str(tmp_path / "odd")).collect()) == [(0, None, 1), (1, 4, 2), (3, 4, 2)]
    write_token_files(frame(spark, []), str(tmp_path / "none"), TOKENIZER, end_id=2)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def best_fit_decreasing(lengths, size):
    """Number of sequences when pieces are placed one by one, longest first, in the fullest that holds them."""
    gaps = []
    for n in sorted(lengths, reverse=True):
        fitting = [g for g in gaps if g >= n]
        if fitting:
            gaps.remove(min(fitting))
            gaps.append(min(fitting) - n)
        else:
            gaps.append(size - n)
    return len(gaps)


def check_places(placed, size):
    """Sequences are gapless from offset 0 and hold at most ``size``; returns their number."""
    sequences = {}
    for sequence, offset, length in placed:
        sequences.setdefault(sequence, []).append((offset, length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size
    return len(sequences)


@pytest.mark.parametrize("seed", range(40))
def test_bulk_steps_need_no_more_sequences_than_one_by_one(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.integers(5, 120))
    lengths = rng.integers(1, size + 1, int(rng.integers(1, 300)))
    if seed % 2:
        lengths = np.minimum(size, (rng.pareto(1.2, len(lengths)) * size / 12).astype(int) + 1)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    placed, seen = [], {}
    for length, rank, sharing, first, offset, number in place_sizes(counts, size):
        assert rank == seen.get(length, 0)
        seen[length] = rank + number
        placed += [(first + k // sharing, offset + k % sharing * length, length) for k in range(number)]
    assert seen == counts
    assert check_places(placed, size) <= best_fit_decreasing(lengths.tolist(), size)


def test_packed_documents_hold_every_id_once(spark, whole):
    rows = corpus(8)
    got = pack_documents(frame(spark, rows), TOKENIZER, end_id=0, size=64).collect()
    expected = []
    for i, t in rows:
        ids = [*whole(t), 0]
        expected += [(i, k, at, len(ids[at : at + 64]), crc(ids[at : at + 64])) for k, at in enumerate(range(0, len(ids), 64))]
    assert sorted(tuple(r)[:5] for r in got) == sorted(expected)
    used = check_places([(r.sequence_id, r.offset, r.length) for r in got], 64)
    assert used <= best_fit_decreasing([r.length for r in got], 64)


def test_packing_of_repeated_missing_and_no_rows(spark):
    assert pack_documents(frame(spark, []), TOKENIZER).count() == 0
    got = pack_documents(frame(spark, [(None, None), (5, "a"), (5, "a")]), TOKENIZER, size=4).collect()
    assert check_places([(r.sequence_id, r.offset, r.length) for r in got], 4) == 2 and len(got) == 3


def test_many_pieces_of_one_size(spark):
    pieces = spark.range(5_000).selectExpr("id doc_id", "0 piece", "0L start", "3L length", "0L ids_crc32")
    got = pack_pieces(pieces, 10).collect()
    assert check_places([(r.sequence_id, r.offset, r.length) for r in got], 10) == 1667 and len(got) == 5_000
