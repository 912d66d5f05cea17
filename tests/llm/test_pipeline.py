"""Stages of the corpus pipeline on made-up documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skymart.llm import jobs


@pytest.mark.parametrize("in_files", [False, True])
def test_null_and_repeated_ids_pass_every_stage_once(spark, tmp_path, in_files):
    """Made-up texts and addresses, given as rows or as a table of several files."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    texts = {7: "write to someone@example.org about the garden and the old house by the lake",
             None: "other@example.org sells apples, pears and plums at the market every week"}
    rows = [(7, texts[7], "en", "a", 0)] * 3 + [(None, texts[None], "en", "a", 0), (None, None, "en", "a", 0), (9, texts[7], "en", "b", 0)]
    docs = spark.createDataFrame(rows, schema)
    if in_files:
        docs.repartition(3).write.parquet(str(tmp_path / "docs"))
        docs = spark.read.parquet(str(tmp_path / "docs"))
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(7, texts[7]), (None, texts[None]), (None, None)], key=str)
    masked = [r.text for r in corpus_pipeline.mask_personal_data(spark, docs, "").collect()]
    assert len(masked) == len(rows) and not any("@" in (t or "") for t in masked)


def test_noise_and_untaught_languages_are_dropped_and_clean_documents_stay(spark, sf_mid):
    """Made-up sentences beside a whole labelled table; then one of its languages is no longer taught."""
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    strange = [
        "Rano na targu jest dużo ludzi, którzy kupują owoce i warzywa, a dzieci bawią się na placu przed kościołem.",
        "Elke ochtend fietst zij langs het kanaal naar haar werk, waar ze met haar collega's koffie drinkt.",
        "La mattina il mercato si riempie di gente che compra frutta e verdura, mentre i bambini giocano nella piazza.",
        "Утром на рынке много людей, которые покупают фрукты и овощи, а дети играют на площади перед церковью.",
        "xq zjvk wpfh qqzx kjhgf vbnmz xcvwq plkjq zzxq wvut qpwo xmzn kqjx vvbq hgfx zkqw", "12345 --- 678"]
    plain = ["In the morning the market is full of people who buy fruit and vegetables, while the children play in the square.",
             "Am Morgen ist der Markt voller Menschen, die Obst und Gemüse kaufen, während die Kinder auf dem Platz spielen."]
    added = spark.createDataFrame([(-i, t, None, "made up", len(t)) for i, t in enumerate(strange + plain, 1)], docs.schema)
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs.unionByName(added), sf_mid).select("doc_id").collect()}
    assert {i for i in kept if i < 0} == {-len(strange) - 1, -len(strange) - 2}
    clean = {r.doc_id for r in docs.filter(jobs.is_held_out() & F.col("text").rlike("[a-z]")).collect()}
    assert len(clean & kept) >= 0.995 * len(clean) > 100
    taught = docs.withColumn("lang", F.when(F.col("lang") != "es", F.col("lang")))
    left = corpus_pipeline.keep_known_languages(spark, taught, sf_mid).join(docs.filter("lang = 'es'"), "doc_id", "left_semi").count()
    assert left <= 0.05 * docs.filter("lang = 'es'").count()
