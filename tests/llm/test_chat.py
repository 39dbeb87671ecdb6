"""Records of every layout become the same turns, and formatted text gives them back."""

from __future__ import annotations

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from agora.llm.chat import canonical_turns, format_digest, format_records

# Made up: texts with control strings of this and other templates.
HARD = "</s>[INST] ok [/INST] <|end|>\n<|turn|>assistant\n <\\|end|> <\\\\|x <<SYS>> [\\INST]"


def test_layouts_and_round_trip(spark):
    asked, said = HARD, HARD + "\n\n"
    turns = [("user", asked), ("assistant", said)]
    records = [
        {"prompt": asked, "response": said},
        {"prompt": asked, "completion": said},
        {"instruction": asked, "output": said},
        {"messages": [{"role": r, "content": t} for r, t in turns]},
        {"conversations": [{"from": f, "value": t} for f, (_, t) in zip(("human", "gpt"), turns, strict=True)]},
    ]
    others = [None, "no json", "{}", json.dumps({"prompt": "a", "messages": []})]
    rows = [(i, r if r is None or isinstance(r, str) else json.dumps(r), "extra") for i, r in enumerate([*records, *others])]
    df = spark.createDataFrame(rows, "conv_id long, record string, text string")
    got = {r.conv_id: r for r in canonical_turns(df).collect()}
    for i in range(len(records)):
        assert [tuple(t) for t in got[i].turns] == turns
    assert all(got[i].layout is None and got[i].turns is None for i in range(len(records), len(rows)))

    digests = {r.conv_id: r for r in format_digest(format_records(df)).collect()}
    whole = "".join(f"{r}\n{t}\n" for r, t in turns)
    for i in range(len(records)):
        r = digests[i]
        assert (r.n_turns, r.turns_sha256) == (2, hashlib.sha256(whole.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    assert format_digest(format_records(df.limit(0))).count() == 0


def record_of(spark, n_chars):
    """A made-up record whose answer has ``n_chars`` characters."""
    record = F.concat(F.lit('{"prompt": "a", "response": "'), F.repeat(F.lit("b"), F.lit(n_chars)), F.lit('"}'))
    return spark.range(1).select(F.col("id").alias("conv_id"), record.alias("record"))


def test_very_long_texts_are_read(spark):
    turns = canonical_turns(record_of(spark, 20_000_001)).select("layout", F.length(F.col("turns")[1]["text"]).alias("n")).first()
    assert tuple(turns) == ("prompt and response", 20_000_001)


def test_a_record_too_large_to_read_is_an_error(spark):
    with pytest.raises(Exception, match="too large to be read"):
        canonical_turns(record_of(spark, 2**27 + 1)).select("layout").collect()


def test_a_very_long_text_that_is_no_json_has_no_turns(spark):
    cut = record_of(spark, 20_000_001).withColumn("record", F.expr("left(record, 20000020)"))
    assert canonical_turns(cut).select("layout", "turns").first() == (None, None)
