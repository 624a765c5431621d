"""The whole pipeline on odd rows: repeated ids, missing values and columns named like the stages' own."""

from collections import Counter

import corpus_pipeline
from clvflow.llm.mixing import mix_plan

NAMES = ["_size", "_taken", "_crc", "_left", "row", "n", "others", "shard", "a.b"]


def test_odd_tables_pass_through_all_stages(spark, scratch):
    # Invented words in two languages, told apart by their letters.
    def text(i: int) -> str:
        letters = "abcdefgh" if i % 2 else "stuvwxyz"
        return " ".join(letters[(i * 7 + k * k) % 8] + letters[(i + k) % 8] + letters[k % 8] for k in range(40 + i % 9))

    rows = [(i, text(i), "one" if i % 2 else "two", f"s{i % 3}", 5, *[i] * len(NAMES)) for i in range(120)]
    rows += [rows[3]] * 4 + [(None, text(500 + i), None, None, None, *[None] * len(NAMES)) for i in range(3)]
    rows += [(7, text(900), "two", "s1", 5, *[-7] * len(NAMES)), (1000, None, None, "s1", None, *[None] * len(NAMES)), (1001, " ", None, "s1", 0, *[1] * len(NAMES))]
    columns = ", ".join(["doc_id long, text string, lang string, source string, n_chars long", *(f"`{n}` long" for n in NAMES)])
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, text(10)), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    planned = None
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        if name == "mixing":
            planned = {r.doc_id: r.taken for r in mix_plan(docs).collect() if r.taken}
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        got = docs.collect()
        if name == "language":
            assert len(got) == len({r.doc_id for r in got}) == 128
            assert {r.doc_id for r in got} >= set(range(120))
        if name == "near_duplicates":
            texts = Counter(r.text for r in got)
            assert max(texts.values()) == 1 and rows[3][1] in texts
        if name == "decontamination":
            assert text(10) not in {r.text for r in got}
        if name == "mixing":
            taken = Counter()
            for r in got:
                taken[r.doc_id] += len(r.text.split())
            assert taken == planned
        assert docs.columns == columns.replace(" long", "").replace(" string", "").replace("`", "").split(", ") or name == "sharding"
        assert all(r["a.b"] == r["_size"] == r["others"] for r in got)
    assert docs.columns[-1] == "shard" and {r.shard for r in got} <= set(range(24))
