"""Language identification with one Bloom filter for all languages.

The filter's slots hold one bit per language.  Looking up an n-gram ANDs its slots, which gives every
language that knows the n-gram at once.  Each language's hits in a text, less those expected by chance
from how full its slice of the filter is, decide the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlake.llm.sampling import bounded_sample
from roundlake.llm.words import mix, text_chunks

UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
HASHES = 3
# Everything in ASCII but letters separates words.
SPACED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


@dataclass
class LanguageFilters:
    """``slices[w][slot]`` has bit ``i`` set if language ``64 * w + i`` has an n-gram in that slot."""

    languages: list[str]
    slices: np.ndarray
    ngram: int

    def chance(self) -> np.ndarray:
        """Per language, the share of unknown n-grams that the filter takes for known ones."""
        return np.array([np.mean((self.slices[i // 64] >> np.uint64(i % 64)) & np.uint64(1)) for i in range(len(self.languages))]) ** HASHES


def ngrams(texts: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``length`` bytes of all lower-cased texts, and where each text's runs begin.

    Texts are set apart by ``length`` spaces, so no run holds letters of two of them.
    """
    parts = [b" " + text.lower().encode("utf-8", "surrogatepass").translate(SPACED) + b" " * length for text in texts]
    codes = np.frombuffer(b"".join(parts) + b" " * length, dtype=np.uint8)
    total = np.zeros(len(codes) - length, dtype=np.uint64)
    for at in range(length):
        total = (total << np.uint64(8)) | codes[at : at + len(total)]
    return mix(total), np.cumsum([0, *map(len, parts)])


def slots(hashes: np.ndarray, size: int) -> list[np.ndarray]:
    """The slots of each hash; ``size`` is a power of two of 2 ** 21 at most."""
    return [((hashes >> np.uint64(21 * i)) & np.uint64(size - 1)).astype(np.int64) for i in range(HASHES)]


def fit_language_filters(
    labelled: DataFrame,
    most_documents: int = 20_000,
    ngram: int = 4,
    min_share: float = 0.01,
    size: int = 1 << 20,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageFilters:
    """Learn which n-grams each language uses, from ``most_documents`` labelled texts at most.

    An n-gram belongs to a language if at least the share ``min_share`` of its texts (two texts at
    least, when there are so many) have it.  Rows without text or language are left out.  The filter
    has ``size`` slots whatever the size of the sample, so it can be broadcast.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sample = bounded_sample(rows, "text", most_documents)
    documents = {row["lang"]: row["count"] for row in sample.groupBy("lang").count().collect()}
    languages = sorted(documents)
    needed = {lang: max(min(2, n), int(np.ceil(min_share * n))) for lang, n in documents.items()}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, group in batch.groupby("lang"):
                for part in text_chunks(group):
                    hashes, begins = ngrams(list(part["text"]), ngram)
                    distinct = [np.unique(hashes[a:b]) for a, b in zip(begins[:-1], begins[1:])]
                    found, times = np.unique(np.concatenate(distinct), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "ngram": found.view(np.int64), "documents": times})

    slices = np.zeros((max(1, -(-len(languages) // 64)), size), dtype=np.uint64)
    if not languages:
        return LanguageFilters(languages, slices, ngram)
    number = F.create_map(*[F.lit(x) for i, lang in enumerate(languages) for x in (lang, i)])
    least = F.create_map(*[F.lit(x) for lang in languages for x in (lang, needed[lang])])
    known = (
        sample.mapInPandas(count, "lang string, ngram long, documents long")
        .groupBy("lang", "ngram").agg(F.sum("documents").alias("documents"))
        .where(F.col("documents") >= least[F.col("lang")])
        .withColumn("number", number[F.col("lang")])
    )
    slot = [F.shiftrightunsigned("ngram", 21 * i).bitwiseAND(F.lit(size - 1)) for i in range(HASHES)]
    bits = (
        known.select(F.floor(F.col("number") / 64).alias("word"), F.expr("shiftleft(1L, cast(number % 64 as int))").alias("bit"), F.explode(F.array(*slot)).alias("slot"))
        .groupBy("word", "slot").agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    slices[bits["word"].to_numpy(np.int64), bits["slot"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
    return LanguageFilters(languages, slices, ngram)


def language_shares(filters: LanguageFilters, chance: np.ndarray, texts: list[str]) -> np.ndarray:
    """Share of each text's n-grams that each language knows, corrected for false positives."""
    hashes, begins = ngrams(texts, filters.ngram)
    places = slots(hashes, filters.slices.shape[1])
    shares = np.zeros((len(texts), len(filters.languages)))
    for word, table in enumerate(filters.slices):
        members = filters.languages[64 * word : 64 * (word + 1)]
        table = table.astype(np.min_scalar_type((1 << len(members)) - 1))
        masks = table[places[0]] & table[places[1]] & table[places[2]]
        for i in range(len(members)):
            bit = ((masks >> masks.dtype.type(i)) & masks.dtype.type(1)).astype(np.uint32)
            shares[:, 64 * word + i] = np.add.reduceat(bit, begins[:-1])
    shares /= np.diff(begins)[:, None]
    return np.clip((shares - chance) / np.maximum(1 - chance, 1e-9), 0, 1)


def identify_languages(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text.

    Returns the id, ``lang_pred`` and ``score``, the share of the text's n-grams that the language
    knows.  ``lang_pred`` is ``und`` with score 0 for NULL, for texts without a letter, and when no
    language was learned.  Ties go to the first language in alphabetical order.  Repeated rows get
    equal results; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    id_type = docs.schema[id_col].dataType.simpleString()

    def identify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        chance = model.chance()
        for batch in batches:
            for part in text_chunks(batch, most_chars=1_000_000):
                found = pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": UNDETERMINED, "score": 0.0})
                lettered = np.array([isinstance(t, str) and LETTER.search(t) is not None for t in part["text"]])
                if lettered.any() and model.languages:
                    shares = language_shares(model, chance, list(part["text"][lettered]))
                    best = shares.argmax(axis=1)
                    found.loc[lettered, "lang_pred"] = np.array(model.languages, dtype=object)[best]
                    found.loc[lettered, "score"] = shares[np.arange(len(best)), best]
                yield found

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(identify, f"doc_id {id_type}, lang_pred string, score double").withColumnRenamed("doc_id", id_col)
