"""Held-out documents must not teach the models that are judged on them."""

from __future__ import annotations

import random
import zlib

from pyspark.sql import functions as F

from roundlake.llm import queries
from roundlake.session import scratch_folder


def test_languages_of_held_out_documents_are_not_learned(spark):
    """Texts are made up; each language has letters of its own."""
    draw = random.Random(8)
    letters = {"aa": "abcdefg", "bb": "tuvwxyz"}
    rows = []
    for i in range(120):
        lang = "aa" if i % 2 else "bb"
        text = " ".join("".join(draw.choices(letters[lang], k=5)) for _ in range(40))
        rows.append((i, text, lang, "s"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    held_out = {i for i in range(120) if zlib.crc32(str(i).encode()) % 3 == 1}
    folders = [scratch_folder(spark, "languages") for _ in range(2)]
    docs.write.parquet(f"{folders[0]}/documents.parquet")
    wrong = F.when(F.col("doc_id").isin(*held_out), "zz").otherwise(F.col("lang"))
    docs.withColumn("lang", wrong).write.parquet(f"{folders[1]}/documents.parquet")
    first, second = ({r.doc_id: tuple(r) for r in queries.document_languages(spark, folder).collect()} for folder in folders)
    assert first == second
    assert {i for i, r in first.items() if r[1]} == held_out
    assert all(r[2] == ("aa" if i % 2 else "bb") for i, r in first.items())
