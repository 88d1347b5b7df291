"""Token alignment against a plain loop over groups. All texts are made up."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest

from salesmart.llm import token_alignment as ta

TEXTS = [None, "", " ", "a", "Hello world", "Hello world", "Hello  world \n\n x", " lead and trail ", "naïve café 12,345.67 €",
         "日本語のテキスト", "😀😀 ok", "<s> <|endoftext|> </s>", "a" * 700, "ab " * 300, "▁ x▁y", "tab\tand space",
         "it's we'll", "é é", "\x00\x01", "Hello world again, wonderful worldwide"]


@pytest.fixture(scope="module")
def tokens():
    folder = os.environ["TOKENIZER_DIR"]
    return (ta.byte_level_tokens(os.path.join(folder, "byte_bpe_50k.json")),
            ta.piece_tokens(os.path.join(folder, "piece_bpe_32k.model")))


def groups_of(text, a, b):
    """The id lists of both sides in each group; none if a tokenizer changes the text."""
    if not text:
        return []
    sides = []
    for side in (a, b):
        ids, ends, end = side.encode([text])[0], [], 0
        if b"".join(side.table[i] for i in ids) != (" " + text).encode():
            return []
        for i in ids:
            end += len(side.table[i])
            ends.append(end)
        sides.append(list(zip(ids, ends)))
    out, start = [], 0
    for cut in sorted({e for _, e in sides[0]} & {e for _, e in sides[1]}):
        out.append([[i for i, e in side if start < e <= cut] for side in sides])
        start = cut
    return out


def brute_force(texts, a, b):
    links = [Counter((x, y) for xs, ys in groups_of(t, a, b) for x in xs for y in ys) for t in texts]
    count, best = Counter(pair for held in links for pair in held), defaultdict(int)
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    for i, (t, held) in enumerate(zip(texts, links)):
        groups = groups_of(t, a, b)
        text = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        yield (i, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), sum(held.values()),
               sum(n for p, n in held.items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in held.items()),
               hashlib.sha256(text.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("pairs", [ta.TABLE_PAIRS, 50])
def test_alignment(spark, tokens, monkeypatch, pairs):
    """Also with counts that need several passes."""
    monkeypatch.setattr(ta, "TABLE_PAIRS", pairs)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, copies string")
    got = ta.align_tokens(df.repartition(3), *tokens).collect()
    assert sorted(map(tuple, got)) == list(brute_force(TEXTS, *tokens))
    assert sum(r.n_links for r in got) > 500


def test_encoders_follow_their_files(tokens):
    """The same ids as the libraries that the vocabulary files belong to."""
    import sentencepiece
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    bytewise = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bytewise.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    for text in filter(None, TEXTS):
        assert tokens[0].encode([text])[0] == bytewise.encode(" " + text, add_special_tokens=False).ids
        assert tokens[1].encode([text])[0] == model.encode(text)


def test_ids_texts_and_rows(spark, tokens):
    rows = [(None, "Hello world"), (7, "Hello world"), (7, "other"), (7, "other")]
    got = ta.align_tokens(spark.createDataFrame(rows, "doc_id long, text string"), *tokens).collect()
    assert sorted((str(r.doc_id), r.n_a) for r in got) == [("7", 1), ("7", 1), ("7", 2), ("None", 2)]
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert ta.align_tokens(nothing, *tokens).collect() == []
