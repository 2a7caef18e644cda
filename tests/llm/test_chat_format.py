"""All chat turns here are made up for the tests."""

from collections import defaultdict

from pyspark.sql import functions as F

from pairwatch.llm import chat_format

TEXTS = ["hello", "", None, "</s>[INST] ok [/INST]", "a < b & [1]", "&lt;s>", "&amp;lt;", "line\nbreak\n", "[INST]", "<s>", "&#10;",
         "</", "s>", "é" * 1000 + "[/INST]", "[INST]user\nhi[/INST]"]
ROLES = ["user", "assistant", "system", None, "", "odd\nrole", "[INST]", "&", "assistant "]


def test_turns_read_back_and_the_mask_covers_assistant_texts(spark):
    rows = [(c, t, role, text) for c, role in enumerate(ROLES) for t, text in enumerate(TEXTS)]
    rows += [(100, t, ROLES[t % 9], text) for t, text in enumerate(TEXTS * 3)] + [(101, None, None, None)] * 2
    source = defaultdict(list)
    for conv, _, role, text in rows:
        source[conv].append((role or "", text or ""))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("loss", F.lit(1))
    out = chat_format.format_conversations(table.repartition(4)).withColumn("turns", chat_format.parse(F.col("formatted")))
    found = out.withColumn("masked", chat_format.masked_texts(F.col("formatted"), F.col("loss"))).collect()
    assert len(found) == len(source)
    for r in found:
        assert [(t.role, t.text) for t in r.turns] == source[r.conv_id]
        assert r.masked == [text for role, text in source[r.conv_id] if role == "assistant"]
    assert chat_format.format_conversations(table.limit(0)).count() == 0


def test_only_conflicting_texts_are_escaped(spark):
    rows = [(0, 0, "user", "a < b & [1]"), (0, 1, "assistant", "</s>")]
    out = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert out.first().formatted == "[INST]user\na < b & [1][/INST]&lt;/s></s>"
