import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from made_up import prose
from kestrel.llm.pattern_packing import pack_by_patterns, pack_lengths
from kestrel.llm.token_matrices import best_fit_decreasing, write_matrices
from kestrel.llm.tokens import TokenCache, read_definition

ODD = ["", "  a   b \n\n c ", "Ünïcode, naïve. co-op's 'll 12ab", "x<|endoftext|>y", "<|ENDOFTEXT|>", "Σίσυφος 日本語 é ́x", "a\u0085b c \x00 d"]


@pytest.mark.parametrize("name, spaced", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_cached_ids_equal_those_of_whole_texts(name, spaced):
    definition = read_definition(name)
    texts = [*ODD, prose(1, 300), prose(2, 50).title() + "."]
    whole = Tokenizer.from_buffer(definition).encode_batch(texts, add_special_tokens=False)
    found = TokenCache(definition, spaced).encode([t.encode() for t in texts])
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [w.ids for w in whole]


def test_patterns_place_every_piece_without_gaps():
    rng = np.random.default_rng(1)
    lengths = np.minimum(rng.geometric(0.004, 3000), 1000)
    bins, offsets = pack_lengths(lengths, 1000)
    for own in range(bins.max() + 1):
        at = np.flatnonzero(bins == own)
        at = at[np.argsort(offsets[at])]
        assert offsets[at].tolist() == [0, *np.cumsum(lengths[at])[:-1]]
        assert lengths[at].sum() <= 1000
    assert bins.max() + 1 <= np.ceil(lengths.sum() / 1000) * 1.01 + 1


def test_pieces_cover_each_document(documents):
    rows = [(1, prose(1, 3000)), (2, None), (2, ""), (None, "some words"), (3, "some words")]
    found = pack_by_patterns(documents(rows), read_definition("word_bpe_49k.json")).toPandas()
    whole = Tokenizer.from_buffer(read_definition("word_bpe_49k.json"))
    ids = np.array([*whole.encode(rows[0][1], add_special_tokens=False).ids, 0], "<u4")
    own = found[found.doc_id == 1].sort_values("piece")
    assert own.start.tolist() == list(range(0, len(ids), 2048))
    assert own.ids_crc32.tolist() == [zlib.crc32(ids[s:s + 2048].tobytes()) for s in own.start]
    assert found[found.doc_id == 2].length.tolist() == [1, 1]
    assert found.doc_id.isna().sum() == 1


def test_no_documents_give_no_pieces(documents):
    assert pack_by_patterns(documents([]), read_definition("word_bpe_49k.json")).count() == 0


def test_best_fit_takes_the_tightest_row():
    assert best_fit_decreasing([6, 5, 4, 4, 1], 10) == [[0, 2], [1, 3, 4]]


def test_matrices_round_trip(documents):
    texts = [*ODD, prose(3, 2500), None]
    found = write_matrices(documents(list(enumerate(texts))), read_definition("byte_bpe_50k.json"), row_length=256).collect()
    segments = {}
    for row in found:
        ids, positions = (np.frombuffer(row[c], "<u2") for c in ("ids", "position_ids"))
        assert len(ids) == len(positions) == 256 and row.cu_seqlens[-1] == row.n_tokens
        for doc, start, a, b in zip(row.doc_ids, row.starts, row.cu_seqlens, row.cu_seqlens[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            segments.setdefault(doc, {})[start] = ids[a:b]
    decode = Tokenizer.from_buffer(read_definition("byte_bpe_50k.json")).decode
    for doc, text in enumerate(texts):
        ids = np.concatenate([part for _, part in sorted(segments[doc].items())])
        assert ids[-1] == 50256 and decode(ids[:-1].tolist(), skip_special_tokens=False) == (text or "")
