"""Token alignment against a plain walk over whole texts.  All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wattwise.llm.token_alignment import _byte_of_sign, cut, score_links

SCHEMA = "doc_id bigint, text string, id string, row string, pairs string"


def tokens(text: str) -> tuple[list, list]:
    """Ids with byte ranges from both tokenizers over the whole text, nothing if one of them alters it."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    signs = _byte_of_sign()
    sides = ([(i, bytes(signs[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
             [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)])
    placed = []
    for side in sides:
        if b"".join(part for _, part in side) != (" " + text).encode():
            return [], []
        at, out = 0, []
        for i, part in side:
            out.append((i, at, at + len(part)))
            at += len(part)
        placed.append(out)
    return placed[0], placed[1]


def expected(rows: list[tuple]) -> Counter:
    documents, links = Counter(), []
    aligned = [tokens(text) if text else ([], []) for _, text in rows]
    for a, b in aligned:
        own = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        links.append(own)
        documents.update(set(own))
    highest = defaultdict(int)
    for (i, _), n in documents.items():
        highest[i] = max(highest[i], n)
    out = Counter()
    for (key, _), (a, b), own in zip(rows, aligned, links):
        both = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [",".join(str(i) for i, _, e in a if lo < e <= hi) + "|" + ",".join(str(i) for i, _, e in b if lo < e <= hi)
                  for lo, hi in zip([0, *both], both)]
        sha = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        out[key, len(a), len(b), len(groups), len(own), sha, sum(documents[p] == highest[p[0]] for p in own), sum(documents[p] for p in own)] += 1
    return out


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(3)
    signs = ["a", "be", "the", "ion", "É", "ß", "中", "\U0001f600", " ", " ", " ", "  ", "\n", "\t", ".", "'s", "12", " ", "\x1c", "▁", "#"]
    texts = [None, "", " ", "  ", "plain words here", " leads", "trails ", "two  spaces", "a \n b\n\nc", "<s> <unk> <|endoftext|> <0x41>", "▁",
             "unhappiness internationalisation " * 200, *["".join(draw.choices(signs, k=draw.randint(1, 40))) for _ in range(150)]]
    rows = [(i % 90 or None, text, "clash", "clash", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[4:8], SCHEMA)


@pytest.mark.parametrize("held_pairs", [1_000_000, 20])
def test_alignment_equals_a_walk_over_whole_texts(docs, held_pairs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    columns = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"]
    assert Counter(map(tuple, score_links(docs, held_pairs=held_pairs).select(columns).collect())) == expected(rows)


def test_pieces_make_up_the_text():
    for text in ("a b", " a  b ", "a\nb c", "\t", "x \n y z"):
        assert "".join(cut(text)) == " " + text and all(piece[0] == " " for piece in cut(text))


def test_an_empty_table_gives_no_rows(spark):
    assert score_links(spark.createDataFrame([], SCHEMA)).count() == 0
