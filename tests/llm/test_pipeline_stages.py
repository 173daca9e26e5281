"""Stages that filter documents keep exactly the ones they should, with all columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.llm import language, packing


def test_only_unknown_languages_go(spark, folders):
    docs = spark.read.parquet(f"{folders['sf0.01']}/documents.parquet").withColumn("rejected", F.lit(7)).withColumn("score", F.lit("x"))
    # A made-up sentence in a language that no label names, and a text without letters.
    other = "Bugün hava çok güzel, bu yüzden işten sonra çocuklarla birlikte nehir kıyısındaki parka yürüyüşe gidiyoruz."
    added = spark.createDataFrame([(-1, other), (-2, "12 34"), (-3, None)], "doc_id long, text string")
    left = language.drop_unknown_languages(docs.unionByName(added, allowMissingColumns=True))
    assert left.columns == docs.columns and left.where("doc_id < 0").count() == 0
    assert left.where("rejected = 7 and score = 'x'").count() > 0.99 * docs.where("text is not null").count()


def test_buckets_hold_equal_lengths(spark, odd_docs, tmp_path):
    pieces = packing.pack(odd_docs)
    packing.write_buckets(pieces, f"{tmp_path}/buckets")
    stored = spark.read.parquet(f"{tmp_path}/buckets")
    assert stored.where("bucket <> length or octet_length(ids) <> 4 * length").count() == 0
    assert stored.agg(F.sum("length")).first() == pieces.agg(F.sum("length")).first()
