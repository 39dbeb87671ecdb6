"""Token counts equal the tokenizer's own, and quality scores tell held-out good text from bad."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

from agora.llm.compression_classifier import fit_quality_model, quality_score
from agora.llm.tokens import token_counts
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_counts_equal_the_tokenizer(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [
        *ODD_TEXTS, prose(1, 900), "It's THE dog's 1234 x10 ... !!! (a)b", "é é ÀÉ Straße ΑΣ ςΣ", "<|endoftext|> a <|startoftext|>b<|endoftext",
        "日本語のテキスト 中文", "a b c\x1cd\x85e", "the\0cat", "don'T we'LL ’s", "İstanbul ǅ ﬁ ½ ² ٣ १२",
    ]
    tokenizer = Tokenizer.from_file(file)
    docs = documents(spark, texts)
    got = dict(docs.select("doc_id", token_counts(spark, docs.text, file)).collect())
    assert [got[i] for i in range(len(texts))] == [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]


def test_scores_tell_good_from_bad(spark):
    good = [prose(i, 120) for i in range(200)]
    bad = [" ".join(f"{w.upper()}!!! $$$ buy {i}" for w in prose(1000 + i, 40).split()) for i in range(200)]
    texts = [t for pair in zip(good, bad, strict=True) for t in pair]
    rows = spark.createDataFrame([(i, t, 1 - i % 2) for i, t in enumerate(texts)], "id long, text string, quality int")
    model = fit_quality_model(rows.where("id < 300"), "id", "text", "quality")
    held_out = rows.where("id >= 300").select("quality", quality_score(rows.text, model).alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.quality) for r in held_out) >= 0.95 * len(held_out)
    odd = documents(spark, ODD_TEXTS)
    assert all(0 <= r[0] <= 1 for r in odd.select(quality_score(odd.text, model)).collect())
    one_class = fit_quality_model(rows.where("quality = 1 and id < 20"), "id", "text", "quality")
    assert odd.select(quality_score(odd.text, one_class)).count() == len(ODD_TEXTS)
    assert odd.select(quality_score(odd.text, fit_quality_model(rows.limit(0), "id", "text", "quality"))).count() == len(ODD_TEXTS)
