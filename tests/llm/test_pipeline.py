"""The whole way from documents to sequences, on documents made up for the test."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    rng = random.Random(8)
    pool = [a + b + c for a in "ka lo mi ne".split() for b in "do fi gu ha".split() for c in "ra se ti".split()]
    texts = {i: [rng.choice(pool) for _ in range(80)] for i in range(400)}
    toxic = {i for i in texts if i % 8 == 0}
    for i in toxic:
        texts[i][10], texts[i][40] = "snurfel", "grobnika"  # made-up insults
    near = [*texts[3][:30], "quite", "changed", *texts[3][32:]]  # too many edits for a repeated line
    shared = " ".join(texts[5])
    own = " ".join(rng.choice(pool) for _ in range(80))
    rows = {i: " ".join(t) for i, t in texts.items()}
    rows |= {900: rows[1], 901: " ".join(near), 902: "too short", 903: None, 904: "", 905: f"{shared}\n{own}"}
    docs = spark.createDataFrame([(i, t, "en", "s", None) for i, t in rows.items()], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in texts], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(texts) - toxic | {905}
    sizes = {r.doc_id: r.length for r in packed}
    assert sizes[905] < 1.5 * sizes[5]  # the shared line is gone

    empty = tmp_path / "empty"
    docs.where("false").write.parquet(f"{empty}/documents.parquet")
    labels.where("false").write.parquet(f"{empty}/labels.parquet")
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
